-- uses: order_kpi
SELECT * FROM order_kpi
