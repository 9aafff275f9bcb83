-- uses: sales_base, trend_series
WITH slots AS (
    SELECT *, unnest((SELECT list(DISTINCT {yyyy: yyyy, mm: mm}) FROM fiscal_window WHERE fy = 'CY'), recursive := true)
    FROM trend_series
)
SELECT cust, yyyy::INT * 10000 + mm::INT * 100 + 1 AS date_id, cat,
       coalesce(sum(sls) FILTER (fy = 'CY'), 0)::DECIMAL(20, 2) AS cy,
       coalesce(sum(sls) FILTER (fy = 'PY'), 0)::DECIMAL(20, 2) AS py
FROM slots
LEFT JOIN (SELECT ship_to_id AS cust, fy, mm, unnest([cat, 'all']) AS cat, sls FROM sales_base) USING (cust, cat, mm)
GROUP BY ALL
