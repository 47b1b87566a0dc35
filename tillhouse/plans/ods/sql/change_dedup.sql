-- uses: changes
SELECT source_table, coalesce(id, fields ->> 'uid', fields ->> 'dic_code') AS row_key, ts_ms, msg_id, op
FROM changes
WHERE row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, row_key, ts_ms ORDER BY msg_id) = 1
