-- uses: sales_base
SELECT DISTINCT customer_id, ship_to_id, legacy_customer
FROM dim_customer SEMI JOIN sales_base USING (ship_to_id)
