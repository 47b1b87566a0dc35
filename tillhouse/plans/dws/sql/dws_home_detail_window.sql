-- uses: log_records
SELECT
    opens::VARCHAR AS stt,
    (opens + INTERVAL 3 SECOND)::VARCHAR AS edt,
    opens::DATE::VARCHAR AS cur_date,
    count(*) FILTER (page_id = 'home') AS home_uv_ct,
    count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM (
    SELECT page_id, epoch_ms(min(ts - ts % 3000) + 28800000) AS opens
    FROM log_records
    WHERE is_page_view AND page_id IN ('home', 'good_detail')
    GROUP BY mid, page_id, day
)
GROUP BY opens
