-- uses: log_records
SELECT
    mid, sid,
    last(uid ORDER BY ts, msg_id) FILTER (uid <> '') AS uid,
    first(ch ORDER BY ts, msg_id) AS ch,
    min(day)::VARCHAR AS cur_date,
    min(ts) AS start_ms,
    max(ts) AS end_ms,
    count(*) AS pv_ct,
    coalesce(sum(try_cast(during_time AS BIGINT)) FILTER (during_time NOT LIKE '%.%'), 0)::BIGINT AS dur_sum,
    first(page_id ORDER BY ts, msg_id) AS entry_page,
    last(page_id ORDER BY ts, msg_id) AS exit_page,
    string_agg(coalesce(page_id, ''), '>' ORDER BY ts, msg_id) AS page_path,
    count(*) = 1 AS is_bounce
FROM (
    SELECT *, body ->> '$.common.sid' AS sid, body ->> '$.page.during_time' AS during_time
    FROM log_records
    WHERE is_page_view AND sid <> ''
    QUALIFY row_number() OVER (PARTITION BY mid, sid, ts, page_id ORDER BY msg_id) = 1
)
GROUP BY mid, sid
