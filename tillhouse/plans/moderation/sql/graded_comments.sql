-- One grade per order and comment time.
-- uses: comment_order_fact, banned_words
WITH firsts AS (
    SELECT *, [piece FOR piece IN string_split(comment_txt, ',') IF piece <> ''][-1] AS last_piece
    FROM comment_order_fact
    QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY msg_id, info_msg_id) = 1
),
checked AS (
    SELECT
        *,
        EXISTS (SELECT 1 FROM banned_words WHERE word = last_piece) AS ends_badly,
        (SELECT string_agg(word, ', ' ORDER BY word) FROM banned_words WHERE contains(comment_txt, word)) AS found
    FROM firsts
)
SELECT
    order_id, ts_ms, user_id, info_consignee AS consignee, ds, comment_txt AS msg,
    ends_badly::INT AS is_violation,
    CASE WHEN ends_badly THEN 'P0' WHEN found IS NOT NULL THEN 'P1' ELSE '' END AS violation_grade,
    if(ends_badly, last_piece, coalesce(found, '')) AS violation_msg
FROM checked
