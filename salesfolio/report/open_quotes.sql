-- uses: current_order_lines
SELECT DISTINCT cust, unnest(if(fm = 'CYFM', ['fy', 'fm'], ['fy'])) AS tf, dt, city, state, ordernbr, tknby, amount
FROM current_order_lines
WHERE quote_flag = 'Y' AND project_quote_flag = '0'
