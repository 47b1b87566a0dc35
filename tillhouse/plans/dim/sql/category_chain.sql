SELECT leaf.id, leaf.name AS b3name, middle.name AS b2name, top.name AS b1name
FROM base_category leaf
JOIN base_category middle ON middle.cat_level = 2 AND middle.id = leaf.parent_id
JOIN base_category top ON top.cat_level = 1 AND top.id = middle.parent_id
WHERE leaf.cat_level = 3
