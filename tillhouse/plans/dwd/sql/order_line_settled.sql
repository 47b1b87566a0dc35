-- uses: changes
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_us, msg_id) AS position
    FROM changes
    WHERE source_table = 'order_detail' AND op <> 'd' AND id IS NOT NULL
),
walk AS (
    SELECT id, position, arrived_us AS opened_us, msg_id AS opener_msg_id FROM numbered WHERE position = 1
    UNION ALL
    SELECT
        n.id,
        n.position,
        if(arrived_us - opened_us < 5000000, opened_us, arrived_us),
        if(arrived_us - opened_us < 5000000, opener_msg_id, msg_id)
    FROM walk
    JOIN numbered n ON n.id = walk.id AND n.position = walk.position + 1
)
SELECT
    id, opener_msg_id, count(*) OVER (PARTITION BY id, opener_msg_id) AS versions, msg_id, ts_ms,
    try_cast(new ->> 'split_total_amount' AS DECIMAL(16, 2)) AS split_total_amount
FROM walk
JOIN numbered USING (id, position)
QUALIFY row_number() OVER (PARTITION BY id, opener_msg_id ORDER BY ts_ms DESC, msg_id DESC) = 1
