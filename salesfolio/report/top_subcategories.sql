-- uses: list_rows
SELECT cust, tf, cat, entry AS rcat,
       (SELECT first(replace(trim(product_group_desc, ' '), '&', '') ORDER BY product_group_key)
        FROM dim_productgroup WHERE product_group_id = entry) AS rcatdesc,
       slscy AS cy, slspy AS py, r
FROM list_rows
WHERE kind = 'rcat'
