-- The first record of each user and time, with the user's count and sorted sets of values up to it.
-- uses: log_records
SELECT
    uid,
    ts,
    day,
    count(*) OVER so_far AS pv,
    list_sort(list_distinct(list(DISTINCT os) OVER so_far)) AS os,
    list_sort(list_distinct(list(DISTINCT ch) OVER so_far)) AS ch,
    list_sort(list_distinct(list(DISTINCT md) OVER so_far)) AS md,
    list_sort(list_distinct(list(DISTINCT ba) OVER so_far)) AS ba,
    count(DISTINCT search_item) OVER so_far AS search_item_count
FROM (
    SELECT * REPLACE (coalesce(uid, '-1') AS uid)
    FROM log_records
    QUALIFY row_number() OVER (PARTITION BY coalesce(uid, '-1'), ts ORDER BY msg_id) = 1
)
WINDOW so_far AS (PARTITION BY uid ORDER BY ts)
