-- Every message of the change feed and of the rule feed, with its envelope as columns.
SELECT
    *,
    body ->> '$.source.db' AS db,
    body ->> '$.source.table' AS source_table,
    body ->> 'op' AS op,
    CASE WHEN regexp_full_match(body ->> 'ts_ms', '[0-9]{13}') THEN (body ->> 'ts_ms')::BIGINT END AS ts_ms,
    body -> 'before' AS old,
    body -> 'after' AS new,
    if(op = 'd', old, new) AS fields,
    coalesce(op IN ('c', 'u', 'd', 'r') AND source_table IS NOT NULL AND ts_ms IS NOT NULL, false) AS is_change
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
    FROM (
        SELECT 'db' AS topic, msg_id, epoch_us(arrived_at) AS arrived_us, payload FROM topic_db
        UNION ALL
        SELECT 'config', msg_id, epoch_us(arrived_at), payload FROM topic_config
    )
)
