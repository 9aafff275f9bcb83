-- uses: current_order_lines
SELECT cust, unnest(if(fm = 'CYFM', ['fy', 'fm'], ['fy'])) AS tf, dt, city, state, ordernbr, tknby, amount
FROM (
    SELECT * FROM current_order_lines
    WHERE quote_flag = 'N' AND project_quote_flag = '1'
    QUALIFY row_number() OVER (PARTITION BY cust, city, state, ordernbr, tknby, amount ORDER BY dt DESC) = 1
)
