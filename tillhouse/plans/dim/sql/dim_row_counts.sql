-- uses: routing_rules_current, dim_tables_sync
SELECT sink_table, count(DISTINCT row_key) AS row_count, count(row_key) AS cell_count
FROM (SELECT DISTINCT sink_table FROM routing_rules_current WHERE kind = 'dim' AND sink_table <> '')
LEFT JOIN dim_tables_sync USING (sink_table)
GROUP BY ALL
