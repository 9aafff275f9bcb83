-- uses: sales_base
WITH months AS (
    SELECT DISTINCT date_fiscal_yyyymm AS as_of FROM dim_fiscaldates
    WHERE ytd_flag = 1 AND as_of < (SELECT date_fiscal_yyyymm FROM dim_fiscaldates WHERE daily_flag = 1)
), counted AS (
    SELECT 'fy' AS tf, * FROM months JOIN sales_base ON mm::INT <= as_of::INT % 100
    UNION ALL
    SELECT 'fm', * FROM months JOIN sales_base ON mm::INT = as_of::INT % 100
)
SELECT as_of, ship_to_id AS cust, tf, if(grouping(counted.cat) = 1, 'all', counted.cat) AS cat,
       coalesce(sum(sls) FILTER (fy = 'CY'), 0)::DECIMAL(20, 2) AS cy,
       coalesce(sum(sls) FILTER (fy = 'PY'), 0)::DECIMAL(20, 2) AS py
FROM counted
GROUP BY GROUPING SETS ((as_of, ship_to_id, tf), (as_of, ship_to_id, tf, counted.cat))
