-- Every version of an order line, and the negated version before it, with their times of arrival.
-- uses: changes
WITH versions AS (
    SELECT
        *,
        new ->> 'sku_id' AS sku_id,
        try_cast(new ->> 'sku_num' AS DECIMAL(16, 2))::DECIMAL(19, 2)
            * try_cast(new ->> 'order_price' AS DECIMAL(16, 2)) AS original
    FROM changes
    WHERE source_table = 'order_detail' AND op <> 'd' AND id IS NOT NULL
),
signed AS (
    SELECT *, 1 AS sign, msg_id AS cause, arrived_us AS emitted_us FROM versions
    UNION ALL
    SELECT *, -1, lead(msg_id) OVER later, lead(arrived_us) OVER later
    FROM versions
    WINDOW later AS (PARTITION BY id ORDER BY msg_id)
)
SELECT
    cause AS msg_id, sign, id, sku_id, ts_ms,
    (sign * coalesce(round(original, 2), 0))::DECIMAL(38, 2) AS original_amount,
    (sign * coalesce(try_cast(new ->> 'split_activity_amount' AS DECIMAL(16, 2)), 0)::DECIMAL(38, 2)) AS activity_amount,
    (sign * coalesce(try_cast(new ->> 'split_coupon_amount' AS DECIMAL(16, 2)), 0)::DECIMAL(38, 2)) AS coupon_amount,
    (sign * coalesce(try_cast(new ->> 'split_total_amount' AS DECIMAL(16, 2)), 0)::DECIMAL(38, 2)) AS total_amount,
    arrived_us // 1000 AS arrived_ms,
    emitted_us // 1000 AS emitted_ms
FROM signed
WHERE cause IS NOT NULL
