-- uses: top_items_by_sales
SELECT own.* REPLACE (shown.slspy AS slspy, shown.qtypy AS qtypy, (own.slscy - shown.slspy)::DECIMAL(20, 2) AS slsvar)
FROM top_items_by_sales AS own
LEFT JOIN top_items_by_sales AS shown
    ON shown.cust = own.cust AND shown.item_id = own.item_id AND shown.cat IN ('all', own.cat)
QUALIFY row_number() OVER (
    PARTITION BY own.cust, own.tf, own.cat, own.item_id ORDER BY shown.cat <> 'all', shown.tf
) = 1
