-- uses: dws_traffic_window, dws_home_detail_window, dws_user_login_window
-- uses: dws_cart_add_window, dws_province_order_window
SELECT
    cur_date,
    coalesce(sum(uv_ct), 0)::BIGINT AS uv_ct,
    coalesce(sum(sv_ct), 0)::BIGINT AS sv_ct,
    coalesce(sum(pv_ct), 0)::BIGINT AS pv_ct,
    coalesce(sum(dur_sum), 0)::BIGINT AS dur_sum,
    coalesce(sum(home_uv_ct), 0)::BIGINT AS home_uv_ct,
    coalesce(sum(good_detail_uv_ct), 0)::BIGINT AS good_detail_uv_ct,
    coalesce(sum(uu_ct), 0)::BIGINT AS uu_ct,
    coalesce(sum(back_ct), 0)::BIGINT AS back_ct,
    coalesce(sum(cart_add_uu_ct), 0)::BIGINT AS cart_add_uu_ct,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(order_amount), 0) AS order_amount
FROM (
    SELECT * FROM dws_traffic_window
    UNION ALL BY NAME SELECT * FROM dws_home_detail_window
    UNION ALL BY NAME SELECT * FROM dws_user_login_window
    UNION ALL BY NAME SELECT * FROM dws_cart_add_window
    UNION ALL BY NAME SELECT * FROM dws_province_order_window
)
GROUP BY cur_date
