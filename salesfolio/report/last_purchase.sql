SELECT ship_to_id, max(dt) AS last_purchased
FROM fact_sales
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_fiscaldates ON date_key = invoice_date_key
GROUP BY ALL
