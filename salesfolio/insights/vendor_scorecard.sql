-- uses: sales_base
WITH vendors AS (
    SELECT vendor_id, if(grouping(sales.cat) = 1, 'all', sales.cat) AS cat,
           count(DISTINCT ship_to_id) FILTER (is_sale AND fy = 'CY') AS buyers,
           coalesce(sum(sls) FILTER (is_sale AND fy = 'CY'), 0)::DECIMAL(20, 2) AS sold_cy,
           coalesce(sum(sls) FILTER (is_sale AND fy = 'PY'), 0)::DECIMAL(20, 2) AS sold_py,
           coalesce(-sum(sls) FILTER (NOT is_sale AND fy = 'CY'), 0)::DECIMAL(20, 2) AS returned_cy
    FROM (SELECT *, order_type IN ('NS', 'CC', 'QP', 'DC') AS is_sale FROM sales_base) AS sales
    WHERE vendor_id IS NOT NULL AND order_type IS NOT NULL
    GROUP BY GROUPING SETS ((vendor_id), (vendor_id, sales.cat))
)
SELECT *, CASE WHEN sold_cy > 0 THEN returned_cy::DOUBLE / sold_cy END AS return_rate,
       rank() OVER (PARTITION BY cat ORDER BY sold_cy DESC)::INT AS r
FROM vendors
