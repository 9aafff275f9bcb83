WITH used AS (
    SELECT 'fact_sales' AS source_table, *
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM fact_sales)
    UNPIVOT INCLUDE NULLS (value FOR source_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_orders', *
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM fact_orders)
    UNPIVOT INCLUDE NULLS (value FOR source_column IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_credit', 'ship_to_id', ship_to_id FROM fact_credit
    UNION ALL SELECT 'fact_credit', 'terms_key', terms_key::VARCHAR FROM fact_credit
    UNION ALL SELECT 'dim_customer', 'freightcode_key', freightcode_key::VARCHAR FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'location_key', location_key::VARCHAR FROM dim_customer
    UNION ALL SELECT 'dim_invloc', 'item_key', item_key::VARCHAR FROM dim_invloc
    UNION ALL SELECT 'dim_invloc', 'supplier_key', supplier_key::VARCHAR FROM dim_invloc
), checked AS (
    SELECT *, CASE
        WHEN source_column LIKE '%date_key' THEN value IN (SELECT date_key FROM dim_fiscaldates)
        WHEN source_column = 'customer_key' THEN value IN (SELECT customer_key::VARCHAR FROM dim_customer)
        WHEN source_column = 'ship_to_id' THEN value IN (SELECT ship_to_id FROM dim_customer)
        WHEN source_column = 'item_key' THEN value IN (SELECT item_key::VARCHAR FROM dim_item)
        WHEN source_column = 'product_group_key' THEN value IN (SELECT product_group_key::VARCHAR FROM dim_productgroup)
        WHEN source_column = 'supplier_key' THEN value IN (SELECT supplier_key::VARCHAR FROM dim_supplier)
        ELSE value IN (SELECT lookup_key::VARCHAR FROM dim_lookup)
    END AS found
    FROM used
), wanted (source_table, source_column) AS (
    SELECT 'fact_sales',
           unnest(['invoice_date_key', 'customer_key', 'item_key', 'product_group_key', 'carrier_key', 'supplier_key'])
    UNION ALL SELECT 'fact_orders', unnest(['order_date_key', 'customer_key', 'location_key', 'pid_key'])
    UNION ALL SELECT 'fact_credit', unnest(['ship_to_id', 'terms_key'])
    UNION ALL SELECT 'dim_customer', unnest(['freightcode_key', 'location_key'])
    UNION ALL SELECT 'dim_invloc', unnest(['item_key', 'supplier_key'])
)
SELECT source_table, source_column, count(checked.source_column) AS total_rows,
       total_rows - count(value) AS null_rows,
       count(value) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM wanted LEFT JOIN checked USING (source_table, source_column)
GROUP BY source_table, source_column
