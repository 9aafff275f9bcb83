-- uses: timeframe_sales, category_names
SELECT cust, tf, cat, trim(cat_desc, ' ') AS catdesc,
       (sum(sls) FILTER (is_current))::DECIMAL(20, 2) AS cy,
       (sum(coalesce(sls, 0)) FILTER (NOT is_current))::DECIMAL(20, 2) AS py
FROM timeframe_sales LEFT JOIN category_names USING (cat)
GROUP BY ALL
HAVING bool_or(is_current)
