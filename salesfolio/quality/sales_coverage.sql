-- uses: sales_base
SELECT fy,
       CASE WHEN ship_to_id IS NULL THEN 'unknown_customer'
            WHEN legacy_customer IN (SELECT customer FROM report_list) THEN 'reported'
            WHEN ship_to_id IN (SELECT ship_to_id FROM sales_base) THEN 'unlisted_alias'
            ELSE 'unlisted_account' END AS coverage,
       count(DISTINCT ship_to_id) AS accounts, count(*) AS line_rows,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS sls
FROM fact_sales
JOIN fiscal_window ON date_key = invoice_date_key
LEFT JOIN dim_customer USING (customer_key)
GROUP BY fy, coverage
