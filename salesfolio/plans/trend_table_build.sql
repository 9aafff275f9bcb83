-- uses: daily_trend, monthly_trend
SELECT cust, 'fm' AS tf, cat, date_id, cy, py FROM daily_trend
UNION ALL BY NAME
SELECT *, 'fy' AS tf FROM monthly_trend
