-- uses: reported_lines
WITH versions AS (
    SELECT 'new' AS version, * FROM reported_lines
    UNION ALL
    SELECT 'old', * FROM reported_lines WHERE loaded_at < (SELECT dt FROM dim_fiscaldates WHERE daily_flag = 1)
), sums AS (
    SELECT version, ship_to_id AS cust, tf, is_current, cat, vendor_id,
           sum(extended_price)::DECIMAL(20, 2) AS sls, sum(qty_shipped) AS qty
    FROM (
        SELECT 'fy' AS tf, fy = 'CY' AS is_current, * FROM versions
        UNION ALL SELECT 'fm', fm = 'CYFM', * FROM versions WHERE fm IS NOT NULL
    )
    GROUP BY ALL
), compared AS (
    SELECT version, cust, tf, if(grouping(sums.cat) = 1, 'all', sums.cat) AS cat, vendor_id,
           (sum(sls) FILTER (is_current))::DECIMAL(20, 2) AS slscy,
           coalesce(sum(sls) FILTER (NOT is_current), 0) AS slspy,
           sum(qty) FILTER (is_current) AS qtycy,
           coalesce(sum(qty) FILTER (NOT is_current), 0) AS qtypy
    FROM sums
    GROUP BY GROUPING SETS ((version, cust, tf, vendor_id), (version, cust, tf, vendor_id, sums.cat))
    HAVING bool_or(is_current)
), lists AS (
    SELECT version, struct_pack(cust, tf, cat, vendor_id) AS id, slscy, [slscy, slspy, qtycy, qtypy] AS figures,
           rank() OVER (PARTITION BY version, cust, tf, cat ORDER BY slscy DESC NULLS FIRST)::INT AS r
    FROM compared
    QUALIFY r <= 50
)
SELECT unnest(coalesce(was.id, now.id)),
       CASE WHEN was.r IS NULL THEN 'insert' WHEN now.r IS NULL THEN 'delete' ELSE 'update' END AS change,
       was.r AS old_r, now.r AS new_r, was.slscy AS old_slscy, now.slscy AS new_slscy
FROM (FROM lists WHERE version = 'old') AS was
FULL JOIN (FROM lists WHERE version = 'new') AS now ON was.id IS NOT DISTINCT FROM now.id
WHERE was.r IS DISTINCT FROM now.r OR was.figures IS DISTINCT FROM now.figures
