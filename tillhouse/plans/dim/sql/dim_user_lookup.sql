-- uses: dwd_order_detail, dim_tables_sync
SELECT
    id,
    user_id,
    count(row_key) > 0 AS found,
    max(cell_value) FILTER (column_name = 'nick_name') AS nick_name,
    max(cell_value) FILTER (column_name = 'user_level') AS user_level,
    max(cell_value) FILTER (column_name = 'gender') AS gender
FROM dwd_order_detail
LEFT JOIN dim_tables_sync ON sink_table = 'dim_user_info' AND row_key = user_id
GROUP BY id, user_id
