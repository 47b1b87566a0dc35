-- uses: rule_changes
SELECT * EXCLUDE (msg_id, op)
FROM rule_changes
QUALIFY row_number() OVER (PARTITION BY kind, source_table, source_op ORDER BY ts_ms DESC, msg_id DESC) = 1
    AND op <> 'd'
