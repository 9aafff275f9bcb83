-- uses: top_vendors
SELECT own.* REPLACE (
    shown.slspy AS slspy, shown.qtypy AS qtypy, (own.slscy - shown.slspy)::DECIMAL(20, 2) AS slsvar,
    (SELECT first(replace(trim(vendor_name, ' '), '&', '') ORDER BY supplier_key)
     FROM dim_supplier WHERE legacy_vendor_nbr = own.vendor_id) AS vendor
)
FROM top_vendors AS own
LEFT JOIN top_vendors AS shown ON shown.cust = own.cust AND shown.vendor_id = own.vendor_id AND shown.cat = own.cat
QUALIFY row_number() OVER (PARTITION BY own.cust, own.tf, own.cat, own.vendor_id ORDER BY shown.tf) = 1
