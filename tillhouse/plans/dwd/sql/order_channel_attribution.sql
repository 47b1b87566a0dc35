-- uses: latest_inserts, log_records
SELECT
    id AS order_id, fields ->> 'user_id' AS user_id, ts_ms, count(ts) OVER (PARTITION BY id) AS view_count, ch,
    ts AS view_ts
FROM (SELECT * FROM latest_inserts WHERE source_table = 'order_info')
LEFT JOIN (SELECT * FROM log_records WHERE is_page_view AND uid <> '') seen
    ON uid = (fields ->> 'user_id') AND ts BETWEEN ts_ms - 86400000 AND ts_ms
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seen.msg_id DESC) = 1
