-- uses: sales_base
WITH RECURSIVE links AS (
    SELECT a.ship_to_id AS here, b.ship_to_id AS there FROM dim_customer AS a JOIN dim_customer AS b USING (customer_id)
    UNION
    SELECT a.ship_to_id, b.ship_to_id FROM dim_customer AS a JOIN dim_customer AS b USING (legacy_customer)
    WHERE legacy_customer <> ''
), reached (ship_to_id, relative) AS (
    FROM links
    UNION
    SELECT ship_to_id, there FROM reached JOIN links ON here = relative
)
SELECT ship_to_id, min(relative) AS family, count(*) AS family_size,
       coalesce(sum(spend), 0)::DECIMAL(22, 4) AS family_spend
FROM reached
LEFT JOIN (SELECT ship_to_id AS relative, sum(sls) AS spend FROM sales_base WHERE fy = 'CY' GROUP BY ALL)
    USING (relative)
GROUP BY ALL
