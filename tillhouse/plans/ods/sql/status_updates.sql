-- The updates whose status is known beforehand, with the old and the new status.
-- uses: changes
SELECT *, old ->> status_field AS from_status, new ->> status_field AS to_status
FROM changes
JOIN (
    VALUES
        ('order_info', 'order_status'),
        ('payment_info', 'payment_status'),
        ('order_refund_info', 'refund_status'),
        ('refund_payment', 'refund_status')
) status_fields (source_table, status_field) USING (source_table)
WHERE op = 'u' AND (old ->> status_field) IS NOT NULL
