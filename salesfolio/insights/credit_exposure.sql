-- uses: spend_kpi
WITH credit_lines AS (
    SELECT custcredit_key, count(DISTINCT ship_to_id) AS accounts, max(credit_limit) AS credit,
           coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS pastdue
    FROM (SELECT DISTINCT * FROM fact_credit WHERE custcredit_key IS NOT NULL)
    GROUP BY ALL
), spent AS (
    SELECT custcredit_key, sum(cy) AS cy
    FROM (SELECT DISTINCT custcredit_key, ship_to_id FROM fact_credit)
    JOIN spend_kpi ON cust = ship_to_id AND tf = 'fm' AND cat = 'all'
    GROUP BY ALL
)
SELECT credit_lines.*, coalesce(cy, 0)::DECIMAL(20, 2) AS mtd_spend, pastdue + mtd_spend > credit AS over_limit
FROM credit_lines LEFT JOIN spent USING (custcredit_key)
