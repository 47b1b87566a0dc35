-- uses: profile_age_groups, device_profile_windows, term_categories, feature_scores
SELECT
    profile.uid, ts_ms, stt, age_group, pv, judge_os, interest AS search_category,
    coalesce(d.score, 0)::DECIMAL(5, 3) AS device_score,
    coalesce(s.score, 0)::DECIMAL(5, 3) AS search_score,
    (device_score + search_score)::DECIMAL(5, 3) AS score_sum
FROM profile_age_groups profile
JOIN (
    SELECT *, string_split(os, ',')[1] AS judge_os, coalesce(search_category, 'unknown') AS interest
    FROM device_profile_windows
    LEFT JOIN term_categories USING (search_item)
) seen ON seen.uid = profile.uid AND abs(ts - ts_ms) <= 86400000
LEFT JOIN feature_scores d ON d.feature = 'device' AND d.feature_value = judge_os AND d.age_band = age_group
LEFT JOIN feature_scores s ON s.feature = 'search' AND s.feature_value = interest AND s.age_band = age_group
