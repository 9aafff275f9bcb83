-- Structs compare field by field with null as the largest value, which is the order that sections need.
-- uses: account_identities, account_header, spend_kpi, order_kpi, trend_table_build, category_compare
-- uses: top_subcategories, top_vendors, top_items_by_sales, top_items_by_qty, top_returns
-- uses: open_quotes, open_projects, category_filter
WITH headers AS (
    SELECT cust,
           struct_pack(custnum, custname, established, lastpurchased, credit, creditterms, pastdue, freightterms) AS e
    FROM account_header
), items AS (
    SELECT section, cust, struct_pack(tf, cat, vendor, item, itemdesc, slscy, slspy, slsvar, qtycy, qtypy) AS e
    FROM (
        SELECT 'item_sls' AS section, * FROM top_items_by_sales
        UNION ALL SELECT 'item_qty', * FROM top_items_by_qty
        UNION ALL SELECT 'returns', * FROM top_returns
    )
), papers AS (
    SELECT section, cust, struct_pack(tf, dt, city, state, ordernbr, tknby, amount) AS e
    FROM (SELECT 'quotes' AS section, * FROM open_quotes UNION ALL SELECT 'projects', * FROM open_projects)
)
SELECT 'P21' AS origin, customer_id AS p21_customer_id, ship_to_id, legacy_customer,
    array(SELECT e FROM headers WHERE cust = ship_to_id ORDER BY e) AS cust_data,
    array(SELECT struct_pack(tf, cat, cy, py) FROM spend_kpi WHERE cust = ship_to_id ORDER BY tf, cat) AS spend,
    array(SELECT struct_pack(tf, cat, cy, py) FROM order_kpi WHERE cust = ship_to_id ORDER BY tf, cat) AS orders,
    array(SELECT struct_pack(tf, cat, dt := date_id, cy, py) FROM trend_table_build
          WHERE cust = ship_to_id ORDER BY tf, cat, date_id) AS trend,
    array(SELECT struct_pack(tf, cat, catdesc, cy, py) FROM category_compare
          WHERE cust = ship_to_id ORDER BY tf, catdesc, cat) AS cat,
    array(SELECT struct_pack(tf, cat, rcatdesc, cy, py) FROM top_subcategories
          WHERE cust = ship_to_id ORDER BY tf, cat, cy DESC NULLS FIRST, rcatdesc, py) AS rcat,
    array(SELECT struct_pack(tf, cat, vendor, slscy, slspy, slsvar, qtycy, qtypy) FROM top_vendors
          WHERE cust = ship_to_id ORDER BY tf, cat, vendor, slscy, slspy, qtycy, qtypy) AS vendors,
    array(SELECT e FROM items WHERE section = 'item_sls' AND cust = ship_to_id ORDER BY e) AS item_sls,
    array(SELECT e FROM items WHERE section = 'item_qty' AND cust = ship_to_id ORDER BY e) AS item_qty,
    array(SELECT e FROM items WHERE section = 'returns' AND cust = ship_to_id ORDER BY e) AS returns,
    array(SELECT e FROM papers WHERE section = 'quotes' AND cust = ship_to_id[:5] ORDER BY e) AS quotes,
    array(SELECT e FROM papers WHERE section = 'projects' AND cust = ship_to_id[:5] ORDER BY e) AS projects,
    [{key: 'fm', value: 'MTD'}, {key: 'fy', value: 'YTD'}] AS tf,
    array(SELECT struct_pack(key, value) FROM category_filter
          WHERE cust = ship_to_id ORDER BY key <> 'all', value, key) AS category
FROM account_identities
