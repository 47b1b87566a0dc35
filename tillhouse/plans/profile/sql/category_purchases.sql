-- The buyer and top category of every order line that has both.
-- uses: dwd_order_detail, dim_sku_wide
SELECT user_id, category1_name
FROM dwd_order_detail
JOIN dim_sku_wide USING (sku_id)
WHERE user_id <> '' AND category1_name IS NOT NULL
