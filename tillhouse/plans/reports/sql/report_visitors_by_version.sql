-- uses: dws_traffic_window
SELECT vc AS name, sum(uv_ct)::BIGINT AS value FROM dws_traffic_window GROUP BY vc
