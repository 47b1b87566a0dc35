SELECT
    sku.id AS sku_id, sku_name, spu_id, spu_name, tm_id AS trademark_id, tm_name AS trademark_name,
    category3_id, leaf.name AS category3_name,
    leaf.parent_id AS category2_id, middle.name AS category2_name,
    middle.parent_id AS category1_id, top.name AS category1_name
FROM sku_info sku
LEFT JOIN spu_info ON spu_info.id = spu_id
LEFT JOIN base_trademark ON base_trademark.id = tm_id
LEFT JOIN base_category leaf ON leaf.cat_level = 3 AND leaf.id = category3_id
LEFT JOIN base_category middle ON middle.cat_level = 2 AND middle.id = leaf.parent_id
LEFT JOIN base_category top ON top.cat_level = 1 AND top.id = middle.parent_id
