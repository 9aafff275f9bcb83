-- uses: sales_base
SELECT fy, mm,
       CASE WHEN greatest(length(ship_to_id), length(customer_id)) > 10 THEN 'account'
            WHEN length(order_no) > 10 THEN 'order'
            WHEN length(cat) > 3 OR length(rcat) > 10 THEN 'category'
            WHEN length(item_id) > 25 THEN 'item'
            WHEN NOT regexp_full_match(vendor_id, '[0-9]+') THEN 'vendor'
            WHEN abs(sls) >= 100000000 THEN 'amount'
            ELSE 'loaded' END AS outcome,
       count(*) AS base_rows,
       coalesce(sum(qty), 0)::BIGINT AS qty,
       coalesce(sum(sls), 0)::DECIMAL(22, 4) AS sls
FROM sales_base
GROUP BY ALL
