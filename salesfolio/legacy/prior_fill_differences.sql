-- uses: top_subcategories_as_written, top_vendors_as_written, top_items_by_sales_as_written
-- uses: top_items_by_qty_as_written, top_returns_as_written, list_rows
WITH shown (list_name, kind, cust, tf, cat, entry, old_sls, old_qty) AS (
    SELECT 'top_subcategories', 'rcat', cust, tf, cat, rcat, py, NULL FROM top_subcategories_as_written
    UNION ALL
    SELECT 'top_vendors', 'vendor', cust, tf, cat, vendor_id, slspy, qtypy FROM top_vendors_as_written
    UNION ALL
    SELECT 'top_items_by_sales', 'item by sales', cust, tf, cat, item_id, slspy, qtypy
    FROM top_items_by_sales_as_written
    UNION ALL
    SELECT 'top_items_by_qty', 'item by qty', cust, tf, cat, item_id, slspy, qtypy FROM top_items_by_qty_as_written
    UNION ALL
    SELECT 'top_returns', 'return', cust, tf, cat, item_id, slspy, qtypy FROM top_returns_as_written
)
SELECT list_name, shown.cust, shown.tf, count(*) AS list_rows,
       count(*) FILTER (
           slspy IS DISTINCT FROM old_sls OR (shown.kind <> 'rcat' AND qtypy IS DISTINCT FROM old_qty)
       ) AS changed_rows,
       max(abs(slspy - coalesce(old_sls, 0)))::DECIMAL(20, 2) AS largest_change
FROM shown
JOIN list_rows AS own
    ON own.kind = shown.kind AND own.cust = shown.cust AND own.tf = shown.tf
    AND own.cat IS NOT DISTINCT FROM shown.cat AND own.entry IS NOT DISTINCT FROM shown.entry
GROUP BY ALL
HAVING changed_rows > 0
