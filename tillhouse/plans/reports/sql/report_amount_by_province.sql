-- uses: dws_province_order_window
SELECT province_name AS name, sum(order_amount) AS value FROM dws_province_order_window GROUP BY province_name
