-- uses: top_subcategories, list_sums
SELECT * REPLACE ((
    SELECT max(coalesce(sls, 0)) FROM list_sums AS sums
    WHERE kind = 'rcat' AND NOT is_current AND sums.cust = own.cust AND sums.tf = own.tf AND entry = own.rcat
) AS py)
FROM top_subcategories AS own
