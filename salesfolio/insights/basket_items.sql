-- The distinct items shipped per order.
SELECT DISTINCT order_no, item_id
FROM fact_sales
WHERE order_no IS NOT NULL AND item_id IS NOT NULL AND qty_shipped > 0
