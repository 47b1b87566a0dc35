-- Every change of a routing rule.
-- uses: envelopes
SELECT *
FROM (
    SELECT
        right(e.source_table, 3) AS kind,
        fields ->> 'source_table' AS source_table,
        CASE
            WHEN kind = 'dim' THEN NULL
            WHEN (fields ->> 'source_type') = 'insert' THEN 'c'
            WHEN (fields ->> 'source_type') = 'update' THEN 'u'
            WHEN (fields ->> 'source_type') = 'delete' THEN 'd'
            ELSE fields ->> 'source_type'
        END AS source_op,
        fields ->> 'sink_table' AS sink_table,
        fields ->> 'sink_columns' AS sink_columns,
        fields ->> 'sink_family' AS sink_family,
        fields ->> 'sink_row_key' AS sink_row_key,
        ts_ms,
        msg_id,
        op
    FROM envelopes e
    WHERE topic = 'config' AND is_change AND e.source_table IN ('table_process_dim', 'table_process_dwd')
)
WHERE source_table IS NOT NULL
