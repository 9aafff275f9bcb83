WITH months AS (
    SELECT date_fiscal_yyyymm, max(dt) + 1 AS closed FROM dim_fiscaldates GROUP BY ALL
)
SELECT date_fiscal_yyyymm AS fiscal_month, cat, count(*) AS line_rows,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS sls,
       count(*) FILTER (loaded_at::DATE > closed) AS late_rows,
       coalesce(sum(extended_price) FILTER (loaded_at::DATE > closed), 0)::DECIMAL(22, 4) AS late_sls,
       max(loaded_at::DATE - dt)::INT AS max_delay
FROM fact_sales
JOIN dim_fiscaldates ON date_key = invoice_date_key
JOIN months USING (date_fiscal_yyyymm)
LEFT JOIN dim_productgroup USING (product_group_key)
GROUP BY ALL
