-- uses: profile_age_groups, labelled_order_changes, feature_scores
SELECT
    uid, profile.ts_ms, age_group, order_id, total_amount, time_period, price_range,
    coalesce(t.score, 0)::DECIMAL(5, 3) AS time_score,
    coalesce(p.score, 0)::DECIMAL(5, 3) AS price_score
FROM profile_age_groups profile
JOIN labelled_order_changes placed ON user_id = uid AND abs(placed.ts_ms - profile.ts_ms) <= 3600000
LEFT JOIN feature_scores t ON t.feature = 'time' AND t.feature_value = time_period AND t.age_band = age_group
LEFT JOIN feature_scores p ON p.feature = 'price' AND p.feature_value = price_range AND p.age_band = age_group
WHERE time_period IS NOT NULL AND total_amount >= 0
QUALIFY row_number() OVER (PARTITION BY uid, profile.ts_ms ORDER BY placed.ts_ms, msg_id) = 1
