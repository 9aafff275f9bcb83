-- uses: timeframe_sales
SELECT cust, tf, if(grouping(sales.cat) = 1, 'all', sales.cat) AS cat,
       coalesce(sum(sls) FILTER (is_current), 0)::DECIMAL(20, 2) AS cy,
       coalesce(sum(sls) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS py
FROM timeframe_sales AS sales
GROUP BY GROUPING SETS ((cust, tf), (cust, tf, sales.cat))
