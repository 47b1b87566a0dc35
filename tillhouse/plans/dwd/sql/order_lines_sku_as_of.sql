-- uses: latest_inserts, product_versions
SELECT
    line.id,
    line.fields ->> 'sku_id' AS sku_id,
    line.ts_ms,
    coalesce(product.op <> 'd', false) AS found,
    if(found, sku_name, NULL) AS sku_name,
    if(found, price, NULL) AS price,
    if(found, product.ts_ms, NULL) AS version_ts_ms
FROM latest_inserts line
LEFT JOIN product_versions product ON product.id = (line.fields ->> 'sku_id') AND coalesce(product.ts_ms, 0) <= line.ts_ms
WHERE source_table = 'order_detail'
QUALIFY row_number() OVER (PARTITION BY line.id ORDER BY product.ts_ms DESC NULLS LAST, product.msg_id DESC) = 1
