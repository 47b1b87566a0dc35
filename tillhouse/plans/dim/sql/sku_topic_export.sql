SELECT id, spu_id, sku_name, price, tm_id, category3_id FROM sku_info
