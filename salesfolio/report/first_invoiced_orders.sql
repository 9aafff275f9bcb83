-- uses: sales_base
SELECT ship_to_id AS cust, if(grouping(sales.cat) = 1, 'all', sales.cat) AS cat, order_no, min(date_id) AS date_id
FROM sales_base AS sales
WHERE order_type IN ('NS', 'CC', 'QP')
GROUP BY GROUPING SETS ((ship_to_id, order_no), (ship_to_id, order_no, sales.cat))
