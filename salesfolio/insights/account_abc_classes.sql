-- uses: spend_kpi
SELECT cust, cy AS spend, rank() OVER (ORDER BY cy DESC) AS r,
       (sum(cy) OVER (ORDER BY cy DESC) - sum(cy) OVER (PARTITION BY cy))::DECIMAL(20, 2) AS spend_above,
       CASE WHEN spend_above < 0.80 * sum(cy) OVER () THEN 'A'
            WHEN spend_above < 0.95 * sum(cy) OVER () THEN 'B'
            ELSE 'C' END AS abc
FROM spend_kpi
WHERE tf = 'fy' AND cat = 'all' AND cy > 0
