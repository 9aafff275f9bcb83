WITH dimension_rows (source_table, dim_key, business_id, label) AS (
    SELECT 'dim_customer', customer_key, ship_to_id, ship_to_name FROM dim_customer
    UNION ALL SELECT 'dim_item', item_key, item_id, item_desc FROM dim_item
    UNION ALL SELECT 'dim_productgroup', product_group_key, product_group_id, product_group_desc FROM dim_productgroup
    UNION ALL SELECT 'dim_supplier', supplier_key, vendor_id, vendor_name FROM dim_supplier
), lines (source_table, dim_key, invoice_line_id, extended_price) AS (
    SELECT 'dim_customer', customer_key, invoice_line_id, extended_price FROM fact_sales
    UNION ALL SELECT 'dim_item', item_key, invoice_line_id, extended_price FROM fact_sales
    UNION ALL SELECT 'dim_productgroup', product_group_key, invoice_line_id, extended_price FROM fact_sales
    UNION ALL SELECT 'dim_supplier', supplier_key, invoice_line_id, extended_price FROM fact_sales
)
SELECT source_table, business_id, count(DISTINCT dim_key) AS dim_rows, min(dim_key) AS lowest_key,
       count(DISTINCT label) AS label_count, count(invoice_line_id) AS line_rows,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS sls
FROM dimension_rows LEFT JOIN lines USING (source_table, dim_key)
GROUP BY ALL
HAVING dim_rows > 1
