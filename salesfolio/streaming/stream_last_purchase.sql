SELECT ship_to_id, min(dt) AS first_purchased, max(dt) AS last_purchased,
       max(dt) + 90 < (SELECT dt FROM dim_fiscaldates WHERE daily_flag = 1) AS dormant
FROM fact_sales
JOIN dim_customer USING (customer_key)
JOIN dim_fiscaldates ON date_key = invoice_date_key
GROUP BY ship_to_id
