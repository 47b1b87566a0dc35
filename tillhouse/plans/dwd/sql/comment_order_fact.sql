-- uses: changes
SELECT
    c.msg_id,
    info.msg_id AS info_msg_id,
    c.op,
    c.ts_ms,
    c.id,
    c.order_id,
    c.new ->> 'user_id' AS user_id,
    c.new ->> 'sku_id' AS sku_id,
    c.new ->> 'nick_name' AS nick_name,
    c.new ->> 'appraise' AS appraise,
    coalesce(dic_name, 'N/A') AS dic_name,
    c.new ->> 'comment_txt' AS comment_txt,
    strftime(epoch_ms(c.ts_ms + 28800000), '%Y%m%d') AS ds,
    info.op AS info_op,
    info.ts_ms AS info_ts_ms,
    image ->> 'order_status' AS info_order_status,
    image ->> 'consignee' AS info_consignee,
    image ->> 'total_amount' AS info_total_amount
FROM changes c
JOIN (SELECT *, if(len(json_keys(new)) > 0, new, old) AS image FROM changes WHERE source_table = 'order_info') info
    ON (image ->> 'id') = c.order_id AND abs(info.ts_ms - c.ts_ms) <= 60000
LEFT JOIN base_dic ON dic_code = (c.new ->> 'appraise')
WHERE c.source_table = 'comment_info' AND c.op <> 'd'
