-- The reported accounts, each with its lowest-keyed listed customer row.
-- uses: sales_base
SELECT ship_to_id, customer_id, legacy_customer
FROM dim_customer SEMI JOIN sales_base USING (ship_to_id)
WHERE legacy_customer IN (SELECT customer FROM report_list)
QUALIFY row_number() OVER (PARTITION BY ship_to_id ORDER BY customer_key) = 1
