-- Every reported account with every category that has a chart.
-- uses: sales_base, category_names
SELECT DISTINCT ship_to_id AS cust, unnest((SELECT list_append(list(cat), 'all') FROM category_names)) AS cat
FROM sales_base
