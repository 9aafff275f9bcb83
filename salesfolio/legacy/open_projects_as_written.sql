-- uses: current_order_lines
WITH projects AS (
    SELECT * FROM current_order_lines WHERE quote_flag = 'N' AND project_quote_flag = '1'
), readings AS (
    SELECT cust, fm, dt, city, state, ordernbr, tknby, amount FROM projects
    UNION
    SELECT ship_to_id, fm, max(dt), home.city, home.st, ordernbr, tknby, amount
    FROM projects
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_lookup AS home ON lookup_key = location_key
    GROUP BY ALL
)
SELECT cust, unnest(if(fm = 'CYFM', ['fy', 'fm'], ['fy'])) AS tf, * EXCLUDE (cust, fm) FROM readings
