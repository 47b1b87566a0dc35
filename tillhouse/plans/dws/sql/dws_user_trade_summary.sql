-- uses: dwd_order_detail, dwd_payment_success, dwd_order_cancel, dwd_refund_success
SELECT
    user_id,
    count(DISTINCT order_id) FILTER (step = 'order') AS order_count,
    count(DISTINCT order_id) FILTER (step = 'paid') AS paid_count,
    count(DISTINCT order_id) FILTER (step = 'cancel') AS cancel_count,
    count(DISTINCT order_id) FILTER (step = 'refund') AS refund_count,
    coalesce(sum(try_cast(amount AS DECIMAL(16, 2))) FILTER (step = 'order'), 0) AS order_amount,
    coalesce(sum(try_cast(amount AS DECIMAL(16, 2))) FILTER (step = 'paid'), 0) AS paid_amount,
    coalesce(sum(try_cast(amount AS DECIMAL(16, 2))) FILTER (step = 'cancel'), 0) AS cancel_amount,
    coalesce(sum(try_cast(amount AS DECIMAL(16, 2))) FILTER (step = 'refund'), 0) AS refund_amount,
    min(ts_ms) FILTER (step = 'order') AS first_order_ms,
    max(ts_ms) FILTER (step = 'order') AS last_order_ms
FROM (
    SELECT 'order' AS step, user_id, order_id, ts_ms, split_total_amount AS amount FROM dwd_order_detail
    UNION ALL SELECT 'paid', user_id, order_id, ts_ms, split_payment_amount FROM dwd_payment_success
    UNION ALL SELECT 'cancel', user_id, order_id, ts_ms, split_total_amount FROM dwd_order_cancel
    UNION ALL SELECT 'refund', user_id, order_id, ts_ms, refund_amount FROM dwd_refund_success
)
WHERE user_id <> ''
GROUP BY user_id
