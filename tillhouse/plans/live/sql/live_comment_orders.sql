-- A batch with both comments and orders moves the watermark to three seconds behind the slower of the two.
-- uses: batched_changes
WITH sides AS (
    SELECT *, source_table = 'order_info' AS is_order
    FROM batched_changes
    WHERE is_order OR source_table = 'comment_info' AND op <> 'd'
),
watermarks AS (
    SELECT batch, least(max(ts_ms) FILTER (is_order), max(ts_ms) FILTER (NOT is_order)) - 3000 AS watermark
    FROM sides
    GROUP BY batch
    HAVING count(DISTINCT is_order) = 2
),
on_time AS (SELECT * FROM sides ANTI JOIN watermarks ON watermarks.batch < sides.batch AND ts_ms <= watermark)
SELECT
    c.order_id,
    c.msg_id,
    c.ts_ms,
    c.fields ->> 'comment_txt' AS comment_txt,
    info.msg_id AS info_msg_id,
    info.fields ->> 'order_status' AS info_order_status
FROM on_time c
JOIN on_time info ON info.id = c.order_id AND abs(info.ts_ms - c.ts_ms) <= 60000
WHERE info.is_order AND NOT c.is_order
