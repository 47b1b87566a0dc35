-- uses: dwd_order_detail, dwd_order_cancel, dwd_refund_success, dim_sku_wide
SELECT
    strftime(epoch_ms(ts_ms + 28800000), '%Y-%m-%d') AS cur_date,
    category1_name,
    coalesce(sum(try_cast(ordered AS DECIMAL(16, 2))), 0) AS order_amount,
    coalesce(sum(try_cast(cancelled AS DECIMAL(16, 2))), 0) AS cancel_amount,
    coalesce(sum(try_cast(refunded AS DECIMAL(16, 2))), 0) AS refund_amount,
    order_amount - cancel_amount - refund_amount AS net_amount
FROM (
    SELECT sku_id, ts_ms, split_total_amount AS ordered FROM dwd_order_detail
    UNION ALL BY NAME SELECT sku_id, ts_ms, split_total_amount AS cancelled FROM dwd_order_cancel
    UNION ALL BY NAME SELECT sku_id, ts_ms, refund_amount AS refunded FROM dwd_refund_success
)
LEFT JOIN dim_sku_wide USING (sku_id)
GROUP BY 1, 2
