-- uses: dws_sku_order_window
SELECT trademark_name AS name, sum(order_amount) AS value FROM dws_sku_order_window GROUP BY trademark_name
