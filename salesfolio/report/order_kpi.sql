-- uses: first_invoiced_orders, fiscal_window
WITH dated AS (SELECT * FROM first_invoiced_orders JOIN fiscal_window USING (date_id) WHERE cat IS NOT NULL)
SELECT cust, 'fy' AS tf, cat, count(*) FILTER (fy = 'CY') AS cy, count(*) FILTER (fy = 'PY') AS py
FROM dated GROUP BY ALL
UNION ALL
SELECT cust, 'fm', cat, count(*) FILTER (fm = 'CYFM'), count(*) FILTER (fm = 'PYFM')
FROM dated WHERE fm IS NOT NULL GROUP BY ALL
