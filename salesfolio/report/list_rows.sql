-- The rows of all five top lists, without labels.
-- uses: list_sums
WITH compared AS (
    SELECT kind, entry, cust, tf, if(grouping(sums.cat) = 1, 'all', sums.cat) AS cat,
           (sum(sls) FILTER (is_current))::DECIMAL(20, 2) AS slscy,
           coalesce(sum(sls) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS slspy,
           (sum(qty) FILTER (is_current))::BIGINT AS qtycy,
           coalesce(sum(qty) FILTER (NOT is_current), 0)::BIGINT AS qtypy
    FROM list_sums AS sums
    GROUP BY GROUPING SETS ((kind, entry, cust, tf), (kind, entry, cust, tf, sums.cat))
    HAVING bool_or(is_current)
)
SELECT *, (slscy - slspy)::DECIMAL(20, 2) AS slsvar,
       rank() OVER (
           PARTITION BY kind, cust, tf, cat
           ORDER BY if(kind = 'return', slscy, 0) NULLS LAST, if(kind = 'item by qty', qtycy, slscy) DESC NULLS FIRST
       )::INT AS r
FROM compared
QUALIFY r <= if(kind = 'rcat', 10, 50)
