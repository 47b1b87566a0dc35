-- uses: log_records, keyword_segmentation
SELECT epoch_ms(ts - ts % 1000 + 28800000)::VARCHAR AS stt, keyword, day::VARCHAR AS cur_date, count(*) AS keyword_count
FROM log_records
JOIN keyword_segmentation ON phrase = search_item
WHERE is_page_view AND last_page_id = 'search'
GROUP BY ALL
