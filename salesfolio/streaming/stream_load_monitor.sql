SELECT loaded_at::DATE - days_back::INT AS window_start, count(*) AS line_rows,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS sls,
       count(*) - count(dt) AS undated_rows,
       count(*) FILTER (loaded_at::DATE > dt + 2) AS late_rows
FROM (SELECT *, unnest(range(7)) AS days_back FROM fact_sales)
LEFT JOIN dim_fiscaldates ON date_key = invoice_date_key
GROUP BY ALL
