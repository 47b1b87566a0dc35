-- uses: current_rows
SELECT id AS order_id, amount_name, try_cast(fields ->> amount_name AS DECIMAL(16, 2)) AS amount
FROM (
    SELECT
        *,
        unnest(['total_amount', 'original_total_amount', 'activity_reduce_amount', 'coupon_reduce_amount']) AS amount_name
    FROM current_rows
    WHERE source_table = 'order_info'
)
WHERE amount IS NOT NULL
