-- uses: envelopes
WITH edits AS (
    SELECT *
    FROM envelopes
    WHERE topic = 'config' AND is_change AND source_table = 'table_process_dim'
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1
),
actions AS (
    SELECT msg_id, 'drop' AS action, old ->> 'sink_table' AS sink_table, ts_ms FROM edits WHERE op IN ('u', 'd')
    UNION ALL
    SELECT msg_id, 'create', new ->> 'sink_table', ts_ms FROM edits WHERE op <> 'd'
)
SELECT
    *,
    first_value(action = 'create') OVER (PARTITION BY sink_table ORDER BY ts_ms DESC, msg_id DESC, action)
        AS exists_at_end
FROM actions
WHERE sink_table <> ''
