-- Built rows are published without their null fields, so only a delivered null makes a field known.
-- uses: account_report_build
WITH published AS (
    SELECT origin, false AS is_delivered,
           to_json(COLUMNS(* EXCLUDE (origin, p21_customer_id, ship_to_id, legacy_customer)))::VARCHAR
    FROM account_report_build
    UNION ALL
    SELECT origin, true, * EXCLUDE (origin, p21_customer_id, ship_to_id, legacy_customer) FROM harmonized_dataset
), objects AS (
    FROM (SELECT origin, is_delivered, section, unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS element
          FROM published UNPIVOT (body FOR section IN (COLUMNS(* EXCLUDE (origin, is_delivered)))))
    WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT origin, section, field, type, count(*) AS n
    FROM (SELECT origin, is_delivered, section, unnest(json_keys(element)) AS field,
                 unnest(json_type(element, '$.*')) AS type
          FROM objects)
    WHERE is_delivered OR type <> 'NULL'
    GROUP BY ALL
)
SELECT origin, section, field, coalesce(any_value(total), 0) AS objects,
       coalesce(sum(n) FILTER (type = 'VARCHAR'), 0)::BIGINT AS string_values,
       coalesce(sum(n) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')), 0)::BIGINT AS number_values,
       coalesce(sum(n) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')), 0)::BIGINT AS other_values,
       objects - string_values - number_values - other_values AS missing
FROM (SELECT DISTINCT section, field, unnest((SELECT list(DISTINCT origin) FROM published)) AS origin FROM fields)
LEFT JOIN (SELECT origin, section, count(*) AS total FROM objects GROUP BY ALL) USING (origin, section)
LEFT JOIN fields USING (origin, section, field)
GROUP BY origin, section, field
