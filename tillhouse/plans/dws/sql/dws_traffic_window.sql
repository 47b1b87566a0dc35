-- uses: repaired_records
SELECT
    opens::VARCHAR AS stt, vc, ch, ar, repaired_is_new AS is_new,
    (opens + INTERVAL 10 SECOND)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    count(*) FILTER (visit = 1) AS uv_ct,
    count(*) FILTER (coalesce(last_page_id, '') = '') AS sv_ct,
    count(*) AS pv_ct,
    coalesce(sum(try_cast(regexp_extract(body ->> '$.page.during_time', '^-?[0-9]+$') AS BIGINT)), 0)::BIGINT AS dur_sum
FROM (
    SELECT
        *,
        epoch_ms(ts - ts % 10000 + 28800000) AS opens,
        row_number() OVER (PARTITION BY mid, day ORDER BY ts, msg_id) AS visit
    FROM repaired_records
    WHERE is_page_view
)
GROUP BY opens, vc, ch, ar, repaired_is_new
