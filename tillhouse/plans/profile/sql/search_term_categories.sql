-- uses: log_records, term_categories
SELECT search_item, count(*) AS searches, b1_category, coalesce(search_category, 'unknown') AS search_category
FROM log_records
LEFT JOIN term_categories USING (search_item)
WHERE is_page_view AND search_item IS NOT NULL
GROUP BY ALL
