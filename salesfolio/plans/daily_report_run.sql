-- uses: account_report_build
WITH sizes AS (
    SELECT origin, len(COLUMNS(* EXCLUDE (origin, p21_customer_id, ship_to_id, legacy_customer)))
    FROM account_report_build
), texts AS (
    FROM (SELECT * EXCLUDE (p21_customer_id, ship_to_id, legacy_customer) FROM harmonized_dataset)
    UNPIVOT INCLUDE NULLS (body FOR section IN (COLUMNS(* EXCLUDE origin)))
), sections AS (
    FROM sizes UNPIVOT (size FOR section IN (COLUMNS(* EXCLUDE origin)))
    UNION ALL
    SELECT origin, section,
           if(json_type(try_cast(body AS JSON)) = 'ARRAY', json_array_length(try_cast(body AS JSON))::BIGINT, NULL)
    FROM texts
)
SELECT origin, section, count(*) AS report_rows, count(*) - count(size) AS unreadable,
       count(*) FILTER (size = 0) AS empty_rows, coalesce(sum(size), 0)::BIGINT AS elements
FROM sections
GROUP BY ALL
