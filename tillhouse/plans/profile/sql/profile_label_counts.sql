-- uses: user_labels, current_rows, user_age_scores, dwd_order_detail
SELECT label, label_value, count(*) AS users, count(*) FILTER (is_buyer) AS buyers
FROM (
    SELECT
        unnest(['age_group', 'era', 'constellation', 'gender', 'best_band']) AS label,
        unnest([age_group, era, constellation, fields ->> 'gender', age_band]) AS label_value,
        uid IN (SELECT user_id FROM dwd_order_detail) AS is_buyer
    FROM user_labels
    JOIN current_rows ON source_table = 'user_info' AND id = uid
    LEFT JOIN (SELECT * FROM user_age_scores WHERE is_best) USING (uid)
)
GROUP BY ALL
