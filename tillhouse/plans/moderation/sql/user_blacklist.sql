-- uses: graded_comments
SELECT
    user_id,
    count(*) FILTER (violation_grade = 'P0') AS p0_count,
    count(*) FILTER (violation_grade = 'P1') AS p1_count,
    if(p0_count > 0, 'P0', 'P1') AS worst_grade,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms,
    last(violation_msg ORDER BY ts_ms, order_id) AS last_violation_msg
FROM graded_comments
WHERE user_id <> '' AND violation_grade <> ''
GROUP BY user_id
