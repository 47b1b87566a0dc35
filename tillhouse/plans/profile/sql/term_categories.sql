-- The top category and interest group of each leaf category's name.
-- uses: category_chain
SELECT b3name AS search_item, b1name AS b1_category, search_category
FROM category_chain leaf
LEFT JOIN category_compare_dic interest ON category_name = b1name AND b1name <> ''
WHERE b3name <> ''
QUALIFY row_number() OVER (PARTITION BY b3name ORDER BY leaf.id DESC, interest.id) = 1
