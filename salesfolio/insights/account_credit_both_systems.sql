-- uses: sales_base
WITH records AS (
    SELECT ship_to_id AS cust, 'P21' AS origin, credit_limit::DECIMAL(20, 2) AS credit, terms_desc AS creditterms,
           amount_paid::DECIMAL(20, 2) AS pastdue
    FROM fact_credit LEFT JOIN dim_lookup ON lookup_key = terms_key
    UNION
    SELECT ship_to_id, origin, (e ->> 'credit')::DECIMAL(20, 2), e ->> 'creditterms', (e ->> 'pastdue')::DECIMAL(20, 2)
    FROM (SELECT ship_to_id, origin, unnest(json_extract(try_cast(cust_data AS JSON), '$[*]')) AS e
          FROM harmonized_dataset)
)
SELECT * FROM records WHERE cust IN (SELECT ship_to_id FROM sales_base)
