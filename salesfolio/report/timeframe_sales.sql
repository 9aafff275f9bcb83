-- The sales base once per timeframe, with each row's period in that timeframe.
-- uses: sales_base
SELECT ship_to_id AS cust, 'fy' AS tf, fy = 'CY' AS is_current, * FROM sales_base
UNION ALL
SELECT ship_to_id, 'fm', fm = 'CYFM', * FROM sales_base WHERE fm IS NOT NULL
