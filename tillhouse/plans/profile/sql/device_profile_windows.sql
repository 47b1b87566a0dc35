-- uses: log_records
WITH kept AS (
    SELECT * FROM log_records WHERE uid <> '' QUALIFY row_number() OVER (PARTITION BY uid, ts ORDER BY msg_id) = 1
),
active AS (SELECT uid, epoch_ms(ts - ts % 180000 + 28800000)::VARCHAR AS stt, max(ts) AS ts FROM kept GROUP BY ALL)
SELECT
    active.uid,
    stt,
    active.ts,
    count(*) AS pv,
    coalesce(string_agg(DISTINCT os, ',' ORDER BY os), '') AS os,
    coalesce(string_agg(DISTINCT ch, ',' ORDER BY ch), '') AS ch,
    coalesce(string_agg(DISTINCT md, ',' ORDER BY md), '') AS md,
    coalesce(string_agg(DISTINCT ba, ',' ORDER BY ba), '') AS ba,
    coalesce(string_agg(DISTINCT search_item, ',' ORDER BY search_item), '') AS search_item
FROM active
JOIN kept ON kept.uid = active.uid AND kept.ts <= active.ts
GROUP BY active.uid, stt, active.ts
