WITH quotes AS (
    SELECT order_no, min(customer_id) AS cust, min(dt) AS quoted, count(DISTINCT line_no) AS quote_lines
    FROM fact_orders JOIN dim_fiscaldates ON date_key = order_date_key
    WHERE quote_flag = 'Y' AND project_quote_flag = '0'
    GROUP BY ALL
)
SELECT quotes.*, count(dt) > 0 AS won, min(dt) AS first_invoiced,
       coalesce(sum(extended_price), 0)::DECIMAL(22, 4) AS invoiced
FROM quotes
LEFT JOIN (fact_sales JOIN dim_fiscaldates ON date_key = invoice_date_key)
    ON fact_sales.order_no = quotes.order_no AND dt BETWEEN quoted AND quoted + 90
GROUP BY ALL
