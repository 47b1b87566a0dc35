-- The latest state of every order that exists.
-- uses: current_rows
SELECT
    id,
    fields ->> 'user_id' AS user_id,
    fields ->> 'province_id' AS province_id,
    fields ->> 'order_status' AS order_status,
    fields ->> 'consignee' AS consignee,
    try_cast(fields ->> 'total_amount' AS DECIMAL(16, 2)) AS total_amount,
    try_cast(regexp_extract(fields ->> 'create_time', '^[0-9]{13}$') AS BIGINT) AS create_time,
    try_cast(regexp_extract(fields ->> 'operate_time', '^[0-9]{13}$') AS BIGINT) AS operate_time,
    ts_ms
FROM current_rows
WHERE source_table = 'order_info'
