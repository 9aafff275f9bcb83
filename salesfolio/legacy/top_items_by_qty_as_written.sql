-- uses: top_items_by_qty
SELECT own.* REPLACE (shown.slspy AS slspy, shown.qtypy AS qtypy, (own.slscy - shown.slspy)::DECIMAL(20, 2) AS slsvar)
FROM top_items_by_qty AS own
LEFT JOIN top_items_by_qty AS shown
    ON shown.cust = own.cust AND shown.item_id = own.item_id AND shown.cat = coalesce(own.cat, 'all')
QUALIFY row_number() OVER (PARTITION BY own.cust, own.tf, own.cat, own.item_id ORDER BY shown.tf) = 1
