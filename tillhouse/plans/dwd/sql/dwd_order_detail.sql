-- uses: changes, latest_inserts
WITH promotions AS (
    SELECT source_table, fields, fields ->> 'order_detail_id' AS line_id
    FROM changes
    WHERE op = 'c'
    QUALIFY row_number() OVER (PARTITION BY source_table, line_id ORDER BY ts_ms DESC, msg_id DESC) = 1
)
SELECT
    line.id,
    line.order_id,
    head.fields ->> 'user_id' AS user_id,
    line.fields ->> 'sku_id' AS sku_id,
    line.fields ->> 'sku_name' AS sku_name,
    head.fields ->> 'province_id' AS province_id,
    activity.fields ->> 'activity_id' AS activity_id,
    activity.fields ->> 'activity_rule_id' AS activity_rule_id,
    coupon.fields ->> 'coupon_id' AS coupon_id,
    line.date_id,
    line.fields ->> 'create_time' AS create_time,
    line.fields ->> 'sku_num' AS sku_num,
    (
        try_cast(line.fields ->> 'sku_num' AS DECIMAL(16, 2))::DECIMAL(19, 2)
            * try_cast(line.fields ->> 'order_price' AS DECIMAL(16, 2))
    )::VARCHAR AS split_original_amount,
    line.fields ->> 'split_activity_amount' AS split_activity_amount,
    line.fields ->> 'split_coupon_amount' AS split_coupon_amount,
    line.fields ->> 'split_total_amount' AS split_total_amount,
    line.ts_ms
FROM latest_inserts line
JOIN latest_inserts head ON head.source_table = 'order_info' AND head.id = line.order_id
LEFT JOIN promotions activity ON activity.source_table = 'order_detail_activity' AND activity.line_id = line.id
LEFT JOIN promotions coupon ON coupon.source_table = 'order_detail_coupon' AND coupon.line_id = line.id
WHERE line.source_table = 'order_detail'
