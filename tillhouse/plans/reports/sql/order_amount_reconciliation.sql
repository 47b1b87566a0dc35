-- uses: latest_inserts
WITH headers AS (
    SELECT id AS order_id, true AS has_header, try_cast(fields ->> 'total_amount' AS DECIMAL(16, 2)) AS header_amount
    FROM latest_inserts
    WHERE source_table = 'order_info'
),
lines AS (
    SELECT
        order_id,
        coalesce(sum(try_cast(fields ->> 'split_total_amount' AS DECIMAL(16, 2))), 0) AS line_amount,
        count(*) AS counted
    FROM latest_inserts
    WHERE source_table = 'order_detail' AND order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN has_header IS NULL THEN 'no_header' WHEN counted IS NULL THEN 'no_lines' ELSE 'mismatch' END AS problem,
    header_amount,
    line_amount,
    coalesce(counted, 0) AS line_count
FROM headers
FULL JOIN lines USING (order_id)
WHERE (header_amount = line_amount) IS NOT TRUE
