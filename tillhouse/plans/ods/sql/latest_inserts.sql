-- The latest insert of each row.
-- uses: changes
SELECT
    *,
    CASE WHEN regexp_full_match(fields ->> 'create_time', '[0-9]{13}')
        THEN strftime(epoch_ms((fields ->> 'create_time')::BIGINT + 28800000), '%Y-%m-%d')
    END AS date_id
FROM changes
WHERE id IS NOT NULL AND op = 'c'
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY ts_ms DESC, msg_id DESC) = 1
