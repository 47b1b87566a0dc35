-- uses: changes, routing_rules_current
WITH ruled AS (
    SELECT sink_table, fields ->> sink_row_key AS row_key, sink_columns, fields, op, c.ts_ms, msg_id
    FROM changes c
    JOIN routing_rules_current USING (source_table)
    WHERE kind = 'dim' AND sink_table <> '' AND db = 'shop'
),
writes AS (SELECT *, unnest(string_split(sink_columns, ',')) AS column_name FROM ruled WHERE op <> 'd')
SELECT sink_table, row_key, column_name, fields ->> column_name AS cell_value
FROM writes w
WHERE row_key <> '' AND cell_value <> '' AND NOT EXISTS (
    SELECT 1
    FROM ruled d
    WHERE d.op = 'd' AND d.sink_table = w.sink_table AND d.row_key = w.row_key
        AND (d.ts_ms, d.msg_id) > (w.ts_ms, w.msg_id)
)
QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, column_name ORDER BY ts_ms DESC, msg_id DESC) = 1
