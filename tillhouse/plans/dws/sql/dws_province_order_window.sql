-- uses: dwd_order_detail
SELECT
    opens::VARCHAR AS stt,
    province_id,
    (opens + INTERVAL 10 SECOND)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    name AS province_name,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(try_cast(split_total_amount AS DECIMAL(16, 2))), 0) AS order_amount
FROM (SELECT *, epoch_ms(ts_ms - ts_ms % 10000 + 28800000) AS opens FROM dwd_order_detail)
LEFT JOIN base_province ON base_province.id = province_id
GROUP BY opens, province_id, name
