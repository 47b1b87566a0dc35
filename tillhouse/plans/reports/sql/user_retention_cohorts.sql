-- uses: changes, log_records
WITH new_users AS (
    SELECT id AS uid, epoch_ms(ts_ms + 28800000)::DATE AS cohort
    FROM changes
    WHERE source_table = 'user_info' AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms, msg_id) = 1 AND op = 'c'
),
visits AS (
    SELECT cohort, day, uid FROM new_users JOIN log_records USING (uid) WHERE is_page_view AND day >= cohort
    UNION ALL SELECT cohort, cohort, NULL FROM new_users
)
SELECT
    cohort::VARCHAR AS cohort_date,
    (day - cohort)::INTEGER AS day_offset,
    cohort_size,
    count(DISTINCT uid) AS active_users,
    active_users / cohort_size AS retention_rate
FROM visits JOIN (SELECT cohort, count(*) AS cohort_size FROM new_users GROUP BY cohort) USING (cohort)
GROUP BY cohort, day, cohort_size
