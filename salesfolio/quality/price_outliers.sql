-- Unit prices are worked out in whole ten-thousandths, since dividing decimals would give floating point.
WITH priced AS (
    SELECT invoice_line_id, item_id,
           (((extended_price::DECIMAL(22, 4) * 20000)::HUGEINT + qty_shipped) // (2 * qty_shipped::HUGEINT))::BIGINT
               AS units
    FROM fact_sales
    WHERE item_id IS NOT NULL AND qty_shipped > 0 AND extended_price > 0
), medians AS (
    SELECT item_id, list(units ORDER BY units)[(count(*) + 1) // 2] AS usual
    FROM priced GROUP BY item_id HAVING count(*) >= 20
)
SELECT invoice_line_id, item_id, (units * 0.0001)::DECIMAL(12, 4) AS unit_price,
       (usual * 0.0001)::DECIMAL(12, 4) AS usual_price, if(units > 5 * usual, 'high', 'low') AS side
FROM priced JOIN medians USING (item_id)
WHERE units > 5 * usual OR 5 * units < usual
