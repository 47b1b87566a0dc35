-- The snapshot row of each product, without a time, and its changes in the shop's database.
-- uses: changes
SELECT id, spu_id, sku_name, price, tm_id, category3_id, NULL::BIGINT AS ts_ms, NULL::BIGINT AS msg_id, 'r' AS op
FROM sku_info
UNION ALL
SELECT
    id, fields ->> 'spu_id', fields ->> 'sku_name', fields ->> 'price', fields ->> 'tm_id', fields ->> 'category3_id',
    ts_ms, msg_id, op
FROM changes
WHERE source_table = 'sku_info' AND db = 'shop' AND id IS NOT NULL
