-- uses: dwd_order_detail
SELECT
    date_id,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(activity_id) AS activity_lines,
    count(coupon_id) AS coupon_lines,
    coalesce(sum(try_cast(split_total_amount AS DECIMAL(16, 2))), 0) AS order_amount
FROM dwd_order_detail
GROUP BY ALL
