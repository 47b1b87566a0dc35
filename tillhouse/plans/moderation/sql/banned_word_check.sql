-- uses: current_rows, banned_words
SELECT
    piece, piece IN (SELECT word FROM banned_words) AS is_banned, count(DISTINCT id) AS comment_count,
    count(*) AS occurrences
FROM (
    SELECT id, unnest(string_split(fields ->> 'comment_txt', ',')) AS piece
    FROM current_rows
    WHERE source_table = 'comment_info'
)
WHERE piece <> ''
GROUP BY piece
