-- uses: spend_kpi, category_names
SELECT cust, cat AS key, cat_desc AS value
FROM spend_kpi JOIN category_names USING (cat)
WHERE cat <> '0' AND cat_desc IS NOT NULL
UNION
SELECT cust, 'all', 'All' FROM spend_kpi
