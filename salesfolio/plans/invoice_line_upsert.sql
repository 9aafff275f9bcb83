WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_line_id
        ORDER BY loaded_at DESC, extended_price DESC NULLS LAST, qty_shipped DESC NULLS LAST
    ) = 1 AS wins
    FROM fact_sales
)
SELECT invoice_line_id, max(loaded_at) AS loaded_at,
       max(extended_price) FILTER (wins) AS extended_price,
       max(qty_shipped) FILTER (wins) AS qty_shipped,
       count(*) AS versions,
       coalesce(sum(extended_price) FILTER (NOT wins), 0)::DECIMAL(22, 4) AS overstated
FROM placed
GROUP BY invoice_line_id
