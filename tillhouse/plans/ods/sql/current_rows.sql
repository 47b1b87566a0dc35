-- The latest change of each row, unless it is a delete.
-- uses: changes
SELECT *
FROM changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY ts_ms DESC, msg_id DESC) = 1 AND op <> 'd'
