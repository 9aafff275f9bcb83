-- uses: open_quotes, open_projects
WITH placed AS (
    SELECT *, ceil(count(*) OVER listing / 200)::BIGINT AS pages,
           row_number() OVER (listing ORDER BY dt DESC, city, state, ordernbr, tknby, amount) AS place
    FROM (SELECT 'quotes' AS section, * FROM open_quotes UNION ALL SELECT 'projects', * FROM open_projects)
    WHERE cust IS NOT NULL
    WINDOW listing AS (PARTITION BY cust, section, tf)
)
SELECT cust, section, tf, ceil(place / 200)::BIGINT AS page, pages,
       list(struct_pack(dt, city, state, ordernbr, tknby, amount) ORDER BY place) AS lines
FROM placed
GROUP BY ALL
