-- uses: log_records, changes
WITH dated AS (
    SELECT 'topic_log' AS topic, day FROM log_records
    UNION ALL
    SELECT 'topic_db', epoch_ms(ts_ms + 28800000)::DATE FROM changes
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
calendar AS (SELECT day, unnest(['topic_log', 'topic_db']) AS topic FROM days)
SELECT topic, strftime(day, '%Y%m%d')::INT AS day_id, coalesce(seen, 0) AS messages, seen IS NULL AS is_missing
FROM calendar
LEFT JOIN (SELECT topic, day, count(*) AS seen FROM dated GROUP BY ALL) USING (topic, day)
