-- uses: log_records
SELECT
    day::VARCHAR AS cur_date,
    vc,
    count(*) AS record_ct,
    count(*) FILTER (has_start) AS start_ct,
    count(*) FILTER (has_err) AS error_ct,
    count(DISTINCT mid) FILTER (has_err) AS error_devices,
    avg(try_cast(regexp_extract(body ->> '$.start.loading_time', '^-?[0-9]+$') AS BIGINT)) AS avg_loading_ms,
    error_ct / record_ct AS error_rate
FROM log_records
GROUP BY day, vc
