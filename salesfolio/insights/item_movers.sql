-- uses: timeframe_sales
WITH items AS (
    SELECT cust, tf, item_id, count(*) FILTER (is_current) AS rows_cy, count(*) FILTER (NOT is_current) AS rows_py,
           coalesce(sum(sls) FILTER (is_current), 0)::DECIMAL(20, 2) AS slscy,
           coalesce(sum(sls) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS slspy
    FROM timeframe_sales
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT cust, tf, item_id, if(slscy > slspy, 'gain', 'loss') AS direction,
       CASE WHEN rows_py = 0 THEN 'new' WHEN rows_cy = 0 THEN 'lost' ELSE 'kept' END AS status,
       slscy, slspy, (slscy - slspy)::DECIMAL(20, 2) AS slsvar,
       rank() OVER (PARTITION BY cust, tf, slscy > slspy ORDER BY abs(slscy - slspy) DESC)::INT AS r
FROM items
WHERE slscy <> slspy
QUALIFY r <= 10
