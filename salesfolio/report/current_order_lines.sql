-- The order lines of the year to date with their day, branch and employee.
-- uses: fiscal_window
SELECT customer_id AS cust, customer_key, quote_flag, project_quote_flag, dt, fm,
       (SELECT city FROM dim_lookup WHERE lookup_key = location_key) AS city,
       (SELECT st FROM dim_lookup WHERE lookup_key = location_key) AS state,
       order_no AS ordernbr,
       (SELECT emp_name FROM dim_lookup WHERE lookup_key = pid_key) AS tknby,
       qty_ordered AS amount
FROM fact_orders JOIN (fiscal_window JOIN dim_fiscaldates USING (date_key)) ON date_key = order_date_key
WHERE fy = 'CY'
