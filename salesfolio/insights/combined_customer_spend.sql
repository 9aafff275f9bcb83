-- uses: spend_kpi, account_identities
WITH delivered AS (
    SELECT origin, legacy_customer, unnest(json_extract(try_cast(spend AS JSON), '$[*]')) AS e
    FROM (SELECT DISTINCT origin, ship_to_id, legacy_customer, spend FROM harmonized_dataset)
), elements AS (
    SELECT 'P21' AS origin, legacy_customer, tf, cat, cy, py FROM spend_kpi JOIN account_identities ON cust = ship_to_id
    UNION ALL
    SELECT origin, legacy_customer, e ->> 'tf', e ->> 'cat', (e ->> 'cy')::DECIMAL(20, 2), (e ->> 'py')::DECIMAL(20, 2)
    FROM delivered
)
SELECT legacy_customer, tf, cat, coalesce(sum(cy), 0)::DECIMAL(20, 2) AS cy,
       coalesce(sum(py), 0)::DECIMAL(20, 2) AS py, count(DISTINCT origin) AS origins
FROM elements
WHERE legacy_customer IS NOT NULL
GROUP BY ALL
