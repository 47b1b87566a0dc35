-- uses: status_updates
WITH payouts AS (
    SELECT *
    FROM status_updates
    WHERE source_table = 'refund_payment' AND to_status = '1602' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_id DESC) = 1
)
SELECT
    payout.id,
    head.new ->> 'user_id' AS user_id,
    payout.order_id,
    payout.new ->> 'sku_id' AS sku_id,
    head.new ->> 'province_id' AS province_id,
    dic_code AS payment_type_code,
    dic_name AS payment_type_name,
    payout.new ->> 'callback_time' AS callback_time,
    request.new ->> 'refund_num' AS refund_num,
    payout.new ->> 'total_amount' AS refund_amount,
    payout.ts_ms
FROM payouts payout
JOIN status_updates request
    ON request.order_id = payout.order_id AND (request.new ->> 'sku_id') = (payout.new ->> 'sku_id')
JOIN status_updates head ON head.id = payout.order_id
JOIN base_dic ON dic_code = (payout.new ->> 'payment_type')
WHERE request.source_table = 'order_refund_info' AND request.to_status = '0705'
    AND head.source_table = 'order_info' AND head.to_status = '1006'
QUALIFY row_number() OVER (
    PARTITION BY payout.id ORDER BY request.ts_ms DESC, request.msg_id DESC, head.ts_ms DESC, head.msg_id DESC
) = 1
