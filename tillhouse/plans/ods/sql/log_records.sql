-- The app log messages that have a device id and a 13-digit time.
-- uses: log_objects
SELECT
    msg_id,
    epoch_ms(arrived_at) AS arrived_ms,
    body,
    try_cast(body ->> 'ts' AS BIGINT) AS ts,
    epoch_ms(ts + 28800000)::DATE AS day,
    body ->> '$.common.mid' AS mid,
    body ->> '$.common.uid' AS uid,
    body ->> '$.common.is_new' AS is_new,
    body ->> '$.common.vc' AS vc,
    body ->> '$.common.ch' AS ch,
    body ->> '$.common.ar' AS ar,
    body ->> '$.common.md' AS md,
    body ->> '$.common.ba' AS ba,
    string_split(body ->> '$.common.os', ' ')[1] AS os,
    body ->> '$.page.page_id' AS page_id,
    body ->> '$.page.last_page_id' AS last_page_id,
    body ->> '$.page.item' AS item,
    body ->> '$.page.item_type' AS item_type,
    if(item_type = 'keyword', item, NULL) AS search_item,
    json_type(body, '$.start') IS NOT DISTINCT FROM 'OBJECT' AS has_start,
    json_type(body, '$.err') IS NOT DISTINCT FROM 'OBJECT' AS has_err,
    json_type(body, '$.page') IS NOT DISTINCT FROM 'OBJECT' AND NOT has_start AS is_page_view
FROM log_objects
WHERE (body ->> '$.common.mid') <> '' AND regexp_full_match(body ->> 'ts', '[0-9]{13}')
