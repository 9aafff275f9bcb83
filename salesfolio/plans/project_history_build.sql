WITH lines AS (
    SELECT order_no, line_no, customer_id, qty_ordered, dt
    FROM fact_orders JOIN dim_fiscaldates ON date_key = order_date_key
    WHERE quote_flag = 'N' AND project_quote_flag = '1'),
invoices AS (
    SELECT order_no, qty_shipped, extended_price, dt
    FROM fact_sales JOIN dim_fiscaldates ON date_key = invoice_date_key
    WHERE order_no IN (SELECT order_no FROM lines)),
days AS (SELECT order_no, dt AS valid_from FROM lines UNION SELECT order_no, dt FROM invoices),
standing AS (
    SELECT order_no, valid_from, qty_ordered FROM days JOIN lines USING (order_no) WHERE dt <= valid_from
    QUALIFY row_number() OVER (PARTITION BY order_no, valid_from, line_no ORDER BY dt DESC, qty_ordered DESC NULLS LAST) = 1),
orders AS (SELECT order_no, valid_from, count(*) AS n, sum(qty_ordered) AS qty FROM standing GROUP BY ALL),
shipments AS (
    SELECT order_no, valid_from, sum(qty_shipped) AS sent, sum(extended_price) AS billed
    FROM days JOIN invoices USING (order_no) WHERE dt <= valid_from GROUP BY ALL)
SELECT order_no, valid_from, lead(valid_from) OVER (PARTITION BY order_no ORDER BY valid_from) AS valid_to, cust,
    coalesce(n, 0) AS project_lines, coalesce(qty, 0)::DECIMAL(22, 2) AS ordered, coalesce(sent, 0)::BIGINT AS shipped,
    coalesce(billed, 0)::DECIMAL(22, 4) AS invoiced, (ordered - shipped)::DECIMAL(22, 2) AS outstanding
FROM days JOIN (SELECT order_no, min(customer_id) AS cust FROM lines GROUP BY ALL) USING (order_no)
LEFT JOIN orders USING (order_no, valid_from) LEFT JOIN shipments USING (order_no, valid_from)
