-- uses: sales_base
WITH years AS (
    SELECT ship_to_id AS cust, item_id, fy, sum(qty) AS qty, sum(sls) AS sls
    FROM sales_base
    WHERE item_id IS NOT NULL AND qty > 0 AND sls > 0
    GROUP BY ALL
)
SELECT cust,
       coalesce(sum(cy.sls) FILTER (py.fy IS NULL), 0)::DECIMAL(22, 4) AS new_sls,
       coalesce(sum(py.sls) FILTER (cy.fy IS NULL), 0)::DECIMAL(22, 4) AS lost_sls,
       coalesce(sum(cy.sls) FILTER (py.fy IS NOT NULL), 0)::DECIMAL(22, 4) AS kept_cy,
       coalesce(sum(py.sls) FILTER (cy.fy IS NOT NULL), 0)::DECIMAL(22, 4) AS kept_py,
       kept_cy / sum(cy.qty * (py.sls::DOUBLE / py.qty)) AS price_index,
       sum(cy.qty * (py.sls::DOUBLE / py.qty)) / kept_py AS volume_index
FROM (FROM years WHERE fy = 'CY') AS cy
FULL JOIN (FROM years WHERE fy = 'PY') AS py USING (cust, item_id)
GROUP BY cust
