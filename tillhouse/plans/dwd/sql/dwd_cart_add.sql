-- uses: changes
SELECT
    id,
    ts_ms,
    new ->> 'user_id' AS user_id,
    new ->> 'sku_id' AS sku_id,
    if(op = 'c', new ->> 'sku_num', growth::VARCHAR) AS sku_num
FROM (
    SELECT
        *,
        try_cast(regexp_extract(new ->> 'sku_num', '^-?[0-9]+$') AS HUGEINT)
            - try_cast(regexp_extract(old ->> 'sku_num', '^-?[0-9]+$') AS HUGEINT) AS growth
    FROM changes
)
WHERE source_table = 'cart_info' AND id IS NOT NULL AND (op = 'c' OR op = 'u' AND growth > 0)
QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY msg_id DESC) = 1
