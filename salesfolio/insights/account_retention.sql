WITH lines AS (
    SELECT ship_to_id, extended_price, date_fiscal_yyyymm AS fiscal_month,
           min(date_fiscal_yyyymm) OVER (PARTITION BY ship_to_id) AS cohort
    FROM fact_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_fiscaldates ON date_key = invoice_date_key
)
SELECT cohort, fiscal_month,
       date_diff('month', strptime(cohort, '%Y%m'), strptime(fiscal_month, '%Y%m'))::INT AS age,
       count(DISTINCT ship_to_id) AS accounts, cohort_accounts,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS sls
FROM lines
JOIN (SELECT cohort, count(DISTINCT ship_to_id) AS cohort_accounts FROM lines GROUP BY ALL) USING (cohort)
GROUP BY ALL
