-- uses: line_payments
SELECT * EXCLUDE (msg_id, source_table, delay_ms)
FROM line_payments
WHERE source_table = 'payment_info' AND delay_ms BETWEEN -5000 AND 1800000
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY ts_ms DESC, msg_id DESC) = 1
