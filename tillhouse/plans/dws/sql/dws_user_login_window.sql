-- uses: log_records
SELECT
    opens::VARCHAR AS stt,
    (opens + INTERVAL 3 HOUR)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    count(*) FILTER (days_away >= 8) AS back_ct,
    count(*) AS uu_ct
FROM (
    SELECT
        epoch_ms(min(ts - ts % 10800000) + 28800000) AS opens,
        day - lag(day) OVER (PARTITION BY uid ORDER BY day) AS days_away
    FROM log_records
    WHERE is_page_view AND uid <> '' AND coalesce(last_page_id, '') IN ('', 'login')
    GROUP BY uid, day
)
GROUP BY opens
