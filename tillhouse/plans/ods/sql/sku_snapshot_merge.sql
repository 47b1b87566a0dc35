-- uses: product_versions
SELECT * EXCLUDE (msg_id, op)
FROM product_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, msg_id DESC) = 1 AND op <> 'd'
