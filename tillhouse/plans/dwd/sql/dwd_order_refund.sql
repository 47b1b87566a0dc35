-- uses: latest_inserts, status_updates
SELECT
    request.id,
    request.fields ->> 'user_id' AS user_id,
    request.order_id,
    request.fields ->> 'sku_id' AS sku_id,
    u.fields ->> 'province_id' AS province_id,
    date_id,
    request.fields ->> 'create_time' AS create_time,
    kind.dic_code AS refund_type_code,
    kind.dic_name AS refund_type_name,
    reason.dic_code AS refund_reason_type_code,
    reason.dic_name AS refund_reason_type_name,
    request.fields ->> 'refund_reason_txt' AS refund_reason_txt,
    request.fields ->> 'refund_num' AS refund_num,
    request.fields ->> 'refund_amount' AS refund_amount,
    request.ts_ms
FROM latest_inserts request
JOIN status_updates u ON u.id = request.order_id AND abs(u.ts_ms - request.ts_ms) <= 5000
JOIN base_dic kind ON kind.dic_code = (request.fields ->> 'refund_type')
JOIN base_dic reason ON reason.dic_code = (request.fields ->> 'refund_reason_type')
WHERE request.source_table = 'order_refund_info' AND u.source_table = 'order_info' AND to_status = '1005'
QUALIFY row_number() OVER (PARTITION BY request.id ORDER BY u.ts_ms DESC, u.msg_id DESC) = 1
