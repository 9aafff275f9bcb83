-- uses: timeframe_sales
SELECT tf,
       CASE grouping(customer_id, ship_to_id) WHEN 0 THEN 'account' WHEN 1 THEN 'customer' ELSE 'total' END AS level,
       customer_id, ship_to_id,
       coalesce(sum(sls) FILTER (is_current), 0)::DECIMAL(20, 2) AS cy,
       coalesce(sum(sls) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS py,
       count(DISTINCT cust) FILTER (is_current) AS accounts_cy,
       count(DISTINCT cust) FILTER (NOT is_current) AS accounts_py
FROM timeframe_sales
GROUP BY tf, ROLLUP (customer_id, ship_to_id)
