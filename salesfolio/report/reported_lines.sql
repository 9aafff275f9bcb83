-- The invoice lines that the report covers, with their attributes.
-- uses: fiscal_window
SELECT date_id, fy, fm, yyyy, mm, customer_id, ship_to_id, order_no, order_type, groups.cat,
       product_group_id AS rcat, vendor_id, item_id, qty_shipped, extended_price, loaded_at
FROM fact_sales
JOIN fiscal_window ON date_key = invoice_date_key
JOIN dim_customer USING (customer_key)
LEFT JOIN dim_lookup ON lookup_key = carrier_key
LEFT JOIN dim_productgroup AS groups USING (product_group_key)
LEFT JOIN dim_supplier USING (supplier_key)
WHERE legacy_customer IN (SELECT customer FROM report_list)
