-- uses: repaired_records
WITH displays AS (SELECT *, unnest(range(json_array_length(body, '$.displays')::INT)) AS i FROM repaired_records),
actions AS (SELECT *, unnest(range(json_array_length(body, '$.actions')::INT)) AS i FROM repaired_records),
branches AS (
    SELECT *, 'err' AS branch, 0 AS seq, body ->> '$.err.error_code' AS detail FROM repaired_records WHERE has_err
    UNION ALL
    SELECT *, 'start', 0, body ->> '$.start.entry' FROM repaired_records WHERE has_start
    UNION ALL
    SELECT *, 'page', 0, item FROM repaired_records WHERE is_page_view
    UNION ALL
    SELECT * EXCLUDE (i), 'display', i + 1, body ->> printf('$.displays[%d].item', i) FROM displays WHERE NOT has_start
    UNION ALL
    SELECT * EXCLUDE (i), 'action', i + 1, body ->> printf('$.actions[%d].action_id', i) FROM actions WHERE NOT has_start
)
SELECT msg_id, branch, seq::INT AS seq, mid, uid, repaired_is_new AS is_new, page_id, ts, detail
FROM branches
UNION ALL
SELECT msg_id, 'dirty', 0, NULL, NULL, NULL, NULL, NULL, payload
FROM topic_log
WHERE payload IS NOT NULL AND msg_id NOT IN (SELECT msg_id FROM repaired_records)
