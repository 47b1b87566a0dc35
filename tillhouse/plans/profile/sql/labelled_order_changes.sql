-- Every order change that has a buyer, with its time of day and price band.
-- uses: changes
SELECT
    msg_id,
    ts_ms,
    id AS order_id,
    new ->> 'user_id' AS user_id,
    try_cast(new ->> 'total_amount' AS DECIMAL(16, 2)) AS total_amount,
    CASE
        WHEN hour < 5 THEN '凌晨' WHEN hour < 8 THEN '早晨' WHEN hour < 12 THEN '上午' WHEN hour < 14 THEN '中午'
        WHEN hour < 18 THEN '下午' WHEN hour < 21 THEN '晚上' WHEN hour < 24 THEN '夜间'
    END AS time_period,
    CASE
        WHEN total_amount < 0 THEN NULL WHEN total_amount < 1000 THEN 'low'
        WHEN total_amount <= 4000 THEN 'mid' WHEN total_amount > 4000 THEN 'high'
    END AS price_range
FROM (
    SELECT *, hour(epoch_ms(try_cast(regexp_extract(new ->> 'create_time', '^[0-9]{13}$') AS BIGINT) + 28800000)) AS hour
    FROM changes
)
WHERE source_table = 'order_info' AND op <> 'd' AND user_id <> ''
