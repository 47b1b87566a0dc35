-- uses: status_updates
SELECT
    strftime(epoch_ms(ts_ms + 28800000), '%Y-%m-%d') AS cur_date,
    from_status,
    to_status,
    count(DISTINCT (id, ts_ms)) AS transitions,
    count(DISTINCT id) AS order_count
FROM status_updates
WHERE source_table = 'order_info' AND id IS NOT NULL AND from_status <> to_status
GROUP BY ALL
