-- A change is dropped if an earlier batch held one that is a day or more ahead of it.
-- uses: batched_changes
WITH keyed AS (
    SELECT source_table, coalesce(fields ->> 'id', fields ->> 'uid', fields ->> 'dic_code') AS row_key, ts_ms, batch
    FROM batched_changes
    WHERE row_key IS NOT NULL
),
watermarks AS (SELECT batch, max(ts_ms) - 86400000 AS watermark FROM keyed GROUP BY batch)
SELECT DISTINCT source_table, row_key, ts_ms
FROM keyed
ANTI JOIN watermarks ON watermarks.batch < keyed.batch AND ts_ms <= watermark
