-- uses: log_records
SELECT
    sku_id,
    pos_id,
    count(*) FILTER (NOT is_click) AS exposure_ct,
    count(*) FILTER (is_click) AS click_ct,
    click_ct / nullif(exposure_ct, 0) AS click_rate
FROM (
    SELECT shown ->> 'item' AS sku_id, shown ->> 'pos_id' AS pos_id, false AS is_click
    FROM (SELECT unnest(json_extract(body, '$.displays[*]')) AS shown FROM log_records WHERE NOT has_start)
    WHERE (shown ->> 'item_type') = 'sku_id'
    UNION ALL
    SELECT item, body ->> '$.page.from_pos_id', true
    FROM log_records
    WHERE is_page_view AND page_id = 'good_detail' AND item_type = 'sku_id'
)
WHERE sku_id IS NOT NULL AND pos_id IS NOT NULL
GROUP BY sku_id, pos_id
