-- uses: dwd_order_detail, status_updates
SELECT
    line.id, line.order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
    CASE WHEN regexp_full_match(new ->> 'operate_time', '[0-9]{13}')
        THEN strftime(epoch_ms((new ->> 'operate_time')::BIGINT + 28800000), '%Y-%m-%d')
    END AS date_id,
    new ->> 'operate_time' AS cancel_time,
    sku_num, split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, u.ts_ms
FROM dwd_order_detail line
JOIN status_updates u ON u.id = line.order_id AND abs(u.ts_ms - line.ts_ms) <= 1805000
WHERE source_table = 'order_info' AND from_status = '1001' AND to_status = '1003'
QUALIFY row_number() OVER (PARTITION BY line.id ORDER BY u.ts_ms DESC, msg_id DESC) = 1
