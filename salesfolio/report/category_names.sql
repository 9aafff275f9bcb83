-- The description of each category, from its lowest-keyed row.
SELECT cat, first(cat_desc ORDER BY lookup_key) AS cat_desc
FROM dim_lookup
WHERE cat IS NOT NULL
GROUP BY cat
