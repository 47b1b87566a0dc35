-- uses: log_records, dwd_cart_add, dwd_order_detail, dwd_payment_success
SELECT
    cur_date,
    count(*) FILTER (list_contains(stages, 'view')) AS view_users,
    count(*) FILTER (list_contains(stages, 'cart')) AS cart_users,
    count(*) FILTER (list_contains(stages, 'order')) AS order_users,
    count(*) FILTER (list_contains(stages, 'pay')) AS pay_users,
    count(*) FILTER (len(stages) = 4) AS all_stage_users
FROM (
    SELECT strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS cur_date, uid, list(DISTINCT stage) AS stages
    FROM (
        SELECT uid, ts, 'view' AS stage FROM log_records WHERE is_page_view
        UNION ALL SELECT user_id, ts_ms, 'cart' FROM dwd_cart_add
        UNION ALL SELECT user_id, ts_ms, 'order' FROM dwd_order_detail
        UNION ALL SELECT user_id, ts_ms, 'pay' FROM dwd_payment_success
    )
    WHERE uid <> ''
    GROUP BY ALL
)
GROUP BY cur_date
