-- uses: dws_keyword_window
SELECT keyword AS name, sum(keyword_count)::BIGINT AS value FROM dws_keyword_window GROUP BY keyword
