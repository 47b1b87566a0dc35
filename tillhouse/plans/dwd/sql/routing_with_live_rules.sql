-- uses: changes, rule_changes
WITH routed AS (
    SELECT c.msg_id, c.ts_ms, sink_table, r.ts_ms AS rule_ts_ms, fields, string_split(sink_columns, ',') AS listed
    FROM changes c
    JOIN rule_changes r ON kind = 'dwd' AND r.source_table = c.source_table AND source_op = c.op AND r.ts_ms <= c.ts_ms
    QUALIFY row_number() OVER (PARTITION BY c.msg_id ORDER BY r.ts_ms DESC, r.msg_id DESC) = 1
        AND r.op <> 'd' AND sink_table <> ''
),
kept AS (
    SELECT msg_id, string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM (SELECT *, unnest(listed) AS name FROM routed)
    WHERE (fields ->> name) IS NOT NULL
    GROUP BY msg_id
)
SELECT msg_id, ts_ms, sink_table, rule_ts_ms, coalesce(names, '') AS kept_fields
FROM routed
LEFT JOIN kept USING (msg_id)
