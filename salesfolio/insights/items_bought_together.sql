-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM basket_items)
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS together,
       count(*) * (SELECT count(DISTINCT order_no) FROM basket_items) / (a.baskets * b.baskets) AS lift,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INT AS r
FROM counted AS a JOIN counted AS b ON a.order_no = b.order_no AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING together >= 3
QUALIFY r <= 10
