SELECT item_id,
       replace(trim(item_id, ' '), '&', '') AS item,
       replace(trim(item_desc, ' '), '&', '') AS itemdesc,
       replace(trim(vendor_name, ' '), '&', '') AS vendor
FROM dim_item
LEFT JOIN (SELECT * FROM dim_invloc JOIN dim_supplier USING (supplier_key)) USING (item_key)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY item_key, supplier_key) = 1
