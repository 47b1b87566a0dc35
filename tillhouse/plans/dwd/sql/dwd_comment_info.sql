-- uses: changes
SELECT
    id,
    new ->> 'user_id' AS user_id,
    new ->> 'sku_id' AS sku_id,
    dic_code AS appraise,
    dic_name AS appraise_name,
    new ->> 'comment_txt' AS comment_txt,
    ts_ms
FROM changes
JOIN base_dic ON dic_code = (new ->> 'appraise')
WHERE source_table = 'comment_info' AND op = 'c' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_id DESC) = 1
