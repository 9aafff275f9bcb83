-- uses: sales_base, trend_series
WITH weekdays AS (
    SELECT list({date_id: days.date_id, date_id_py: date_id_py})
    FROM fiscal_window JOIN dim_fiscaldates AS days USING (date_key)
    WHERE fm = 'CYFM' AND week_day IN (2, 3, 4, 5, 6)
), slots AS (
    SELECT *, unnest((FROM weekdays), recursive := true) FROM trend_series WHERE cat <> '0'
), sums AS (
    SELECT cust, date_id, cat, sum(sls)::DECIMAL(20, 2) AS sls
    FROM (SELECT ship_to_id AS cust, date_id, unnest([cat, 'all']) AS cat, sls FROM sales_base WHERE fm IS NOT NULL)
    GROUP BY ALL
)
SELECT slots.cust, slots.date_id, slots.cat, coalesce(this.sls, 0) AS cy, coalesce(earlier.sls, 0) AS py
FROM slots
LEFT JOIN sums AS this USING (cust, cat, date_id)
LEFT JOIN sums AS earlier ON earlier.cust = slots.cust AND earlier.cat = slots.cat AND earlier.date_id = date_id_py
