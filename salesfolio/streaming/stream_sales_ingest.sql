SELECT CASE WHEN date_key IS NULL THEN 'no_date'
            WHEN ship_to_id IS NULL THEN 'no_customer'
            WHEN extended_price IS NULL OR qty_shipped IS NULL THEN 'no_amount'
            ELSE 'stored' END AS outcome,
       date_fiscal_yyyymm AS fiscal_month, count(*) AS line_rows,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS sls
FROM (SELECT DISTINCT * FROM fact_sales)
LEFT JOIN dim_fiscaldates ON date_key = invoice_date_key
LEFT JOIN dim_customer USING (customer_key)
GROUP BY ALL
