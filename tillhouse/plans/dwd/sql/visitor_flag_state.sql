-- uses: repaired_records
SELECT
    mid,
    first_day::VARCHAR AS first_day,
    count(*) AS record_count,
    count(*) FILTER (is_new = '1') AS flagged_new,
    count(*) FILTER (is_new <> repaired_is_new) AS repaired
FROM repaired_records
GROUP BY ALL
