-- Rounded sums per period and category of everything that can enter a top list, by kind of entry.
-- uses: timeframe_sales
SELECT kind, entry, cust, tf, is_current, cat, sum(sls)::DECIMAL(20, 2) AS sls, sum(qty) AS qty
FROM (
    SELECT 'rcat' AS kind, rcat AS entry, * FROM timeframe_sales
    UNION ALL SELECT 'vendor', vendor_id, * FROM timeframe_sales
    UNION ALL SELECT 'item by sales', item_id, * FROM timeframe_sales
    UNION ALL SELECT 'item by qty', item_id, * FROM timeframe_sales
    UNION ALL SELECT 'return', item_id, * FROM timeframe_sales WHERE order_type NOT IN ('NS', 'CC', 'QP', 'DC')
)
GROUP BY ALL
