-- uses: current_rows
SELECT
    id AS uid,
    fields ->> 'nick_name' AS nick_name,
    regexp_full_match(nick_name, '[A-Za-z0-9一-龥\[\]\-_+{}:<>`?!~@#$%^&*()"：“—·、，。；‘【】！￥…（）]+') AS is_clean
FROM current_rows
WHERE source_table = 'user_info'
