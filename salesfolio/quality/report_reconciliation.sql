-- uses: spend_kpi, category_compare, trend_table_build, top_vendors
SELECT cust, tf, cy, py,
       (cy - coalesce(chart_cy, 0))::DECIMAL(20, 2) AS chart_gap_cy,
       (py - coalesce(chart_py, 0))::DECIMAL(20, 2) AS chart_gap_py,
       (cy - coalesce(trend_cy, 0))::DECIMAL(20, 2) AS trend_gap_cy,
       (py - coalesce(trend_py, 0))::DECIMAL(20, 2) AS trend_gap_py,
       (cy - coalesce(vendor_cy, 0))::DECIMAL(20, 2) AS vendor_gap_cy
FROM spend_kpi
LEFT JOIN (SELECT cust, tf, sum(cy) AS chart_cy, sum(py) AS chart_py FROM category_compare GROUP BY ALL)
    USING (cust, tf)
LEFT JOIN (SELECT cust, tf, cat, sum(cy) AS trend_cy, sum(py) AS trend_py FROM trend_table_build GROUP BY ALL)
    USING (cust, tf, cat)
LEFT JOIN (SELECT cust, tf, cat, sum(slscy) AS vendor_cy FROM top_vendors GROUP BY ALL) USING (cust, tf, cat)
WHERE cat = 'all'
