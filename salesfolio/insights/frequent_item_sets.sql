-- uses: basket_items
WITH RECURSIVE needed AS (
    SELECT greatest(5, count(DISTINCT order_no) * 0.0005) FROM basket_items
), held (order_no, item_set) AS (
    SELECT order_no, [item_id] FROM basket_items
    UNION ALL
    SELECT order_no, list_append(item_set, item_id) AS grown
    FROM held JOIN basket_items USING (order_no)
    WHERE item_id > item_set[-1] AND len(item_set) < 4
    QUALIFY count(*) OVER (PARTITION BY item_set, item_id) >= (FROM needed)
)
SELECT item_set, len(item_set)::INT AS set_size, count(*) AS baskets
FROM held
WHERE len(item_set) > 1
GROUP BY ALL
