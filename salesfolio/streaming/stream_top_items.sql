-- uses: top_items_by_sales
SELECT cust, tf, cat, item_id, slscy, slspy, qtycy, qtypy, r FROM top_items_by_sales
