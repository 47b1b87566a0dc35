-- uses: score_time_price, score_device_search, score_category_brand
SELECT
    timed.uid, timed.ts_ms, searched.ts_ms AS search_ts_ms, stt, goods.ts_ms AS goods_ts_ms, category_name, tm_name,
    order_id, timed.age_group,
    (time_score + price_score + score_sum + category_score + brand_score)::DECIMAL(5, 3) AS all_sum,
    CASE
        WHEN all_sum >= 0.75 THEN '18-24' WHEN all_sum >= 0.69 THEN '25-29' WHEN all_sum >= 0.585 THEN '30-34'
        WHEN all_sum >= 0.47 THEN '35-39' WHEN all_sum >= 0.365 THEN '40-49' WHEN all_sum >= 0.26 THEN '50+'
        ELSE '0-17'
    END AS new_age_group
FROM score_time_price timed
JOIN score_device_search searched ON searched.uid = timed.uid AND abs(searched.ts_ms - timed.ts_ms) <= 5000
JOIN score_category_brand goods ON goods.uid = timed.uid AND abs(goods.ts_ms - timed.ts_ms) <= 18000000
