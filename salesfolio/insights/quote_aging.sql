WITH lines AS (
    SELECT order_no, pid_key, qty_ordered, (SELECT dt FROM dim_fiscaldates WHERE daily_flag = 1) - dt AS age,
           row_number() OVER (PARTITION BY order_no, line_no ORDER BY dt DESC, qty_ordered DESC NULLS LAST) AS place
    FROM fact_orders JOIN dim_fiscaldates ON date_key = order_date_key
    WHERE quote_flag = 'Y' AND project_quote_flag = '0'
      AND dt <= (SELECT dt FROM dim_fiscaldates WHERE daily_flag = 1)
), quotes AS (
    SELECT min(pid_key) AS pid_key, min(age) AS age, sum(qty_ordered) FILTER (place = 1) AS amount
    FROM lines ANTI JOIN fact_sales USING (order_no)
    GROUP BY order_no
)
SELECT pid_key,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS band,
       emp_name AS tknby, count(*) AS quotes, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM quotes LEFT JOIN dim_lookup ON lookup_key = pid_key
GROUP BY ALL
