-- uses: signed_line_versions
SELECT
    opens::VARCHAR AS stt,
    sku_id,
    (opens + INTERVAL 10 SECOND)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    count(*) FILTER (sign = 1) AS versions,
    count(*) FILTER (sign = -1) AS retractions,
    sum(original_amount) AS original_amount,
    sum(activity_amount) AS activity_reduce_amount,
    sum(coupon_amount) AS coupon_reduce_amount,
    sum(total_amount) AS order_amount
FROM (SELECT *, epoch_ms(emitted_ms - emitted_ms % 10000 + 28800000) AS opens FROM signed_line_versions)
WHERE emitted_ms - arrived_ms < 10000
GROUP BY opens, sku_id
