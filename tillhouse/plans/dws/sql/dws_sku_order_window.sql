-- uses: dwd_order_detail, dim_sku_wide
SELECT
    opens::VARCHAR AS stt,
    sums.sku_id,
    (opens + INTERVAL 10 SECOND)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    product.* EXCLUDE (sku_id),
    sums.* EXCLUDE (opens, sku_id)
FROM (
    SELECT
        epoch_ms(ts_ms - ts_ms % 10000 + 28800000) AS opens,
        sku_id,
        round(coalesce(sum(try_cast(split_original_amount AS DECIMAL(38, 4))), 0), 2) AS original_amount,
        coalesce(sum(try_cast(split_activity_amount AS DECIMAL(16, 2))), 0) AS activity_reduce_amount,
        coalesce(sum(try_cast(split_coupon_amount AS DECIMAL(16, 2))), 0) AS coupon_reduce_amount,
        coalesce(sum(try_cast(split_total_amount AS DECIMAL(16, 2))), 0) AS order_amount
    FROM dwd_order_detail
    GROUP BY ALL
) sums
LEFT JOIN dim_sku_wide product ON product.sku_id = sums.sku_id
