-- The exact number of occurrences of every device, user and ordered product.
-- uses: log_records, changes
SELECT kind, key_value, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total
FROM (
    SELECT 'device' AS kind, mid AS key_value FROM log_records
    UNION ALL
    SELECT 'user', uid FROM log_records WHERE uid <> ''
    UNION ALL
    SELECT 'sku', fields ->> 'sku_id' FROM changes WHERE source_table = 'order_detail' AND op = 'c'
)
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
