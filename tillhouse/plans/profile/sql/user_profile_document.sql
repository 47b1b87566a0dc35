-- uses: current_rows, changes, user_labels, running_device_profile, dwd_order_detail, dim_sku_wide
-- uses: user_age_scores
WITH measurements AS (
    SELECT fields ->> 'uid' AS uid, fields ->> 'height' AS height, fields ->> 'weight' AS weight
    FROM changes
    WHERE source_table = 'user_info_sup_msg'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts_ms DESC, msg_id DESC) = 1 AND op <> 'd'
),
last_events AS (
    SELECT
        *,
        hour(epoch_ms(ts + 28800000)) AS hour,
        count(*) OVER (PARTITION BY uid, (ts + 28800000) // 86400000) AS day_pv
    FROM running_device_profile
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC) = 1
),
last_purchases AS (
    SELECT user_id AS uid, sku_id, trademark_name AS tm_name, category1_name AS b1_name
    FROM dwd_order_detail
    LEFT JOIN dim_sku_wide USING (sku_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, id DESC) = 1
)
SELECT
    uid, fields ->> 'name' AS uname, fields ->> 'gender' AS gender, birthday, age AS base_age,
    constellation AS zodiac_sign, height, weight, os, ch, md, ba,
    CASE
        WHEN hour < 5 THEN '凌晨' WHEN hour < 8 THEN '早晨' WHEN hour < 12 THEN '上午' WHEN hour < 14 THEN '中午'
        WHEN hour < 18 THEN '下午' WHEN hour < 21 THEN '晚上' WHEN hour < 24 THEN '夜间'
    END AS login_time_slot,
    coalesce(day_pv, 0) AS intraday_pv,
    sku_id, tm_name, b1_name, age_band AS best_band, score AS best_score, ts_ms,
    strftime(epoch_ms(ts_ms + 28800000), '%Y%m%d') AS ds
FROM user_labels
JOIN current_rows ON source_table = 'user_info' AND id = uid
LEFT JOIN measurements USING (uid)
LEFT JOIN last_events USING (uid)
LEFT JOIN last_purchases USING (uid)
LEFT JOIN (SELECT * FROM user_age_scores WHERE is_best) USING (uid)
