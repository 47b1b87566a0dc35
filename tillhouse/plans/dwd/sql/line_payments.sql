-- Every order line with every settled payment or refund payment of its order that has a known type.
-- uses: dwd_order_detail, status_updates
SELECT
    line.id AS order_detail_id, line.order_id, user_id, sku_id, sku_name, province_id,
    activity_id, activity_rule_id, coupon_id,
    dic_code AS payment_type_code, dic_name AS payment_type_name, new ->> 'callback_time' AS callback_time,
    sku_num, split_original_amount, split_activity_amount, split_coupon_amount,
    split_total_amount AS split_payment_amount,
    u.ts_ms, msg_id, source_table, u.ts_ms - line.ts_ms AS delay_ms
FROM dwd_order_detail line
JOIN status_updates u ON u.order_id = line.order_id AND to_status = '1602'
JOIN base_dic ON dic_code = (new ->> 'payment_type')
