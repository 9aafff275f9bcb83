-- uses: account_identities
WITH published AS (
    SELECT 'P21' AS origin, ship_to_id, legacy_customer FROM account_identities
    UNION ALL
    SELECT origin, ship_to_id, legacy_customer FROM harmonized_dataset
)
SELECT id_column, id, count(*) AS report_rows, count(DISTINCT origin) AS origins
FROM published UNPIVOT (id FOR id_column IN (ship_to_id, legacy_customer))
GROUP BY ALL
HAVING report_rows > 1
