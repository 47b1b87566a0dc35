-- uses: dws_province_order_window
SELECT province_name AS name, sum(order_count)::BIGINT AS value, 0 AS series
FROM dws_province_order_window
GROUP BY province_name
