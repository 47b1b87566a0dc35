-- uses: changes
WITH distinct_changes AS (
    SELECT *, coalesce(fields ->> 'id', fields ->> 'uid', fields ->> 'dic_code') AS row_key
    FROM changes
    WHERE db = 'shop' AND row_key IS NOT NULL
    QUALIFY msg_id = min(msg_id) OVER (PARTITION BY payload)
),
snapshots AS (
    SELECT 'sku_info' AS source_table, id AS row_key, to_json(s) AS stored FROM sku_info s
    UNION ALL SELECT 'base_trademark', id, to_json(t) FROM base_trademark t
    UNION ALL SELECT 'base_dic', dic_code, to_json(d) FROM base_dic d
),
linked AS (
    SELECT *, if(row_number() OVER history = 1, stored,
        lag(if(op <> 'd' AND json_type(new) = 'OBJECT', new, NULL)) OVER history) AS known
    FROM distinct_changes LEFT JOIN snapshots USING (source_table, row_key)
    WINDOW history AS (PARTITION BY source_table, row_key ORDER BY ts_ms, msg_id)
)
SELECT
    msg_id, source_table, row_key, op, ts_ms,
    CASE
        WHEN op = 'c' AND known IS NOT NULL THEN 'row_exists'
        WHEN op IN ('u', 'd') AND known IS NULL THEN 'missing_row'
        WHEN op IN ('u', 'd') AND len(differing) > 0 THEN 'image_differs'
    END AS problem,
    if(problem = 'image_differs', array_to_string(list_sort(differing), ','), NULL) AS differing_fields
FROM (
    SELECT *, [name FOR name IN json_keys(old) IF (old ->> name) IS DISTINCT FROM (known ->> name)] AS differing
    FROM linked
)
WHERE problem IS NOT NULL
