-- uses: log_records
SELECT
    epoch_ms(opens + 28800000)::VARCHAR AS stt,
    count(*) FILTER (clock IS NULL OR opens + 10000 > clock - 1000) AS on_time_ct,
    count(*) - on_time_ct AS late_ct,
    greatest(max(clock - ts), 0) AS max_lag_ms
FROM (
    SELECT
        ts,
        ts - ts % 10000 AS opens,
        max(ts) OVER (ORDER BY msg_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM log_records
    WHERE is_page_view
)
GROUP BY opens
