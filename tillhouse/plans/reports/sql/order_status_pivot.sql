-- uses: changes
SELECT
    id AS order_id,
    max(ts_ms) FILTER (status = '1001') AS placed_ms,
    max(ts_ms) FILTER (status = '1002') AS paid_ms,
    max(ts_ms) FILTER (status = '1003') AS cancelled_ms,
    max(ts_ms) FILTER (status = '1004') AS closed_ms,
    max(ts_ms) FILTER (status = '1005') AS refund_asked_ms,
    max(ts_ms) FILTER (status = '1006') AS refunded_ms
FROM (SELECT *, new ->> 'order_status' AS status FROM changes)
WHERE source_table = 'order_info' AND op <> 'd' AND id IS NOT NULL
GROUP BY id
