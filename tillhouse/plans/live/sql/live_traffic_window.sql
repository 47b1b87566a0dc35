-- A view is dropped if it is dated over a minute after its arrival, or if an earlier batch has closed its window.
-- uses: log_records
WITH views AS (
    SELECT *, ts - ts % 10000 AS window_ms, epoch_ms(window_ms + 28800000) AS opens,
        ts <= arrived_ms + 60000 AS is_credible, body ->> '$.page.during_time' AS during_time,
        (SELECT count(*) FROM batch_cuts WHERE epoch_ms(cut_at) <= arrived_ms) AS batch
    FROM log_records
    WHERE is_page_view
),
watermarks AS (
    SELECT batch, max(max(if(is_credible, ts, 0))) OVER earlier - 1000 AS watermark
    FROM views
    GROUP BY batch
    WINDOW earlier AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    opens::VARCHAR AS stt, vc, ch, ar, (opens + INTERVAL 10 SECOND)::VARCHAR AS edt, opens::DATE::VARCHAR AS cur_date,
    count(*) FILTER (counts AND coalesce(last_page_id, '') = '') AS sv_ct,
    count(*) FILTER (counts) AS pv_ct,
    coalesce(sum(try_cast(during_time AS BIGINT)) FILTER (counts AND during_time NOT LIKE '%.%'), 0)::BIGINT AS dur_sum,
    count(*) FILTER (NOT counts) AS dropped_ct
FROM (
    SELECT *, is_credible AND window_ms + 10000 > coalesce(watermark, 0) AS counts
    FROM views JOIN watermarks USING (batch)
)
GROUP BY opens, vc, ch, ar
