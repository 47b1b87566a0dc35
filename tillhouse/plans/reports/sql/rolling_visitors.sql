-- The exact numbers of devices per channel, for each day and its trailing week.
-- uses: log_records
WITH views AS (SELECT day, ch, mid FROM log_records WHERE is_page_view),
daily AS (SELECT day, ch, count(*) AS pv_ct, count(DISTINCT mid) AS uv_day FROM views GROUP BY ALL)
SELECT daily.day::VARCHAR AS cur_date, daily.ch, pv_ct, uv_day, count(DISTINCT mid) AS uv_week
FROM daily
JOIN views ON views.ch IS NOT DISTINCT FROM daily.ch AND daily.day - views.day BETWEEN 0 AND 6
GROUP BY ALL
