-- uses: log_records, term_categories, order_labels, dwd_order_detail, dim_sku_wide, user_labels, feature_scores
WITH uses AS (
    SELECT uid, 'device' AS feature, os AS feature_value FROM log_records
    UNION ALL
    SELECT uid, 'search', nullif(search_category, 'unknown')
    FROM log_records
    JOIN term_categories USING (search_item)
    WHERE is_page_view
    UNION ALL
    SELECT user_id, unnest(['time', 'price']), unnest([time_period, price_range]) FROM order_labels
    UNION ALL
    SELECT user_id, unnest(['category', 'brand']), unnest([category1_name, trademark_name])
    FROM dwd_order_detail
    JOIN dim_sku_wide USING (sku_id)
),
favourites AS (
    SELECT uid, feature, feature_value
    FROM uses
    WHERE feature_value <> ''
    GROUP BY uid, feature, feature_value
    QUALIFY row_number() OVER (PARTITION BY uid, feature ORDER BY count(*) DESC, feature_value) = 1
),
scores AS (
    SELECT uid, age_band, coalesce(sum(score), 0)::DECIMAL(5, 3) AS score
    FROM (SELECT uid, unnest(['18-24', '25-29', '30-34', '35-39', '40-49', '50']) AS age_band FROM user_labels)
    LEFT JOIN (SELECT * FROM favourites JOIN feature_scores USING (feature, feature_value)) USING (uid, age_band)
    GROUP BY uid, age_band
)
SELECT *, score > 0 AND row_number() OVER (PARTITION BY uid ORDER BY score DESC, age_band) = 1 AS is_best FROM scores
