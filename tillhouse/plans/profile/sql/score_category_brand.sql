-- uses: profile_age_groups, changes, dim_sku_wide, feature_scores
WITH bought AS (
    SELECT profile.*, category1_name AS category_name, trademark_name AS tm_name
    FROM changes head
    JOIN changes line ON line.order_id = head.id AND abs(line.ts_ms - head.ts_ms) <= 3600000
    JOIN profile_age_groups profile
        ON uid = (head.new ->> 'user_id') AND abs(greatest(line.ts_ms, head.ts_ms) - profile.ts_ms) <= 3600000
    JOIN dim_sku_wide ON sku_id = (line.new ->> 'sku_id')
    WHERE head.source_table = 'order_info' AND head.op <> 'd' AND line.source_table = 'order_detail' AND line.op <> 'd'
)
SELECT
    uid, ts_ms, category_name, tm_name, age_group,
    coalesce(c.score, 0)::DECIMAL(5, 3) AS category_score,
    coalesce(b.score, 0)::DECIMAL(5, 3) AS brand_score
FROM (SELECT DISTINCT uid, ts_ms, age_group, category_name FROM bought WHERE category_name <> '')
JOIN (SELECT DISTINCT uid, ts_ms, tm_name FROM bought WHERE tm_name <> '') USING (uid, ts_ms)
LEFT JOIN feature_scores c ON c.feature = 'category' AND c.feature_value = category_name AND c.age_band = age_group
LEFT JOIN feature_scores b ON b.feature = 'brand' AND b.feature_value = tm_name AND b.age_band = age_group
