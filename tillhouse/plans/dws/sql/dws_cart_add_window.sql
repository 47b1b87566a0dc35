-- uses: dwd_cart_add
SELECT
    opens::VARCHAR AS stt,
    (opens + INTERVAL 5 SECOND)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    count(*) AS cart_add_uu_ct
FROM (
    SELECT epoch_ms(min(ts_ms - ts_ms % 5000) + 28800000) AS opens
    FROM dwd_cart_add
    WHERE user_id IS NOT NULL
    GROUP BY user_id, epoch_ms(ts_ms + 28800000)::DATE
)
GROUP BY opens
