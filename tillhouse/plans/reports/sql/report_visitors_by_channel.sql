-- uses: dws_traffic_window
SELECT ch AS name, sum(uv_ct)::BIGINT AS value, 0 AS series FROM dws_traffic_window GROUP BY ch
