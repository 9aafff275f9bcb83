-- uses: list_rows
SELECT cust, tf, cat, entry AS vendor_id,
       (SELECT first(replace(trim(vendor_name, ' '), '&', '') ORDER BY supplier_key)
        FROM dim_supplier WHERE dim_supplier.vendor_id = entry) AS vendor,
       slscy, slspy, slsvar, qtycy, qtypy, r
FROM list_rows
WHERE kind = 'vendor'
