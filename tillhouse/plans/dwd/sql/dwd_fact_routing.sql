-- uses: changes, routing_rules_current
SELECT msg_id, field_name, sink_table, fields ->> field_name AS field_value, ts_ms
FROM (
    SELECT msg_id, c.ts_ms, fields, sink_table, unnest(list_distinct(string_split(sink_columns, ','))) AS field_name
    FROM changes c
    JOIN routing_rules_current r ON kind = 'dwd' AND r.source_table = c.source_table AND source_op = op
    WHERE sink_table <> ''
)
WHERE field_value IS NOT NULL
