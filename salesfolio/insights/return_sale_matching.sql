WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, invoice_line_id, ship_to_id, item_id, dt, qty_shipped, extended_price, loaded_at,
        order_type IN ('CC', 'QP', 'NS', 'DC') AS is_sale
    FROM fact_sales JOIN dim_customer USING (customer_key)
    JOIN dim_fiscaldates ON date_key = invoice_date_key JOIN dim_lookup ON lookup_key = carrier_key)
SELECT r.invoice_line_id, r.ship_to_id, r.item_id, r.dt AS returned, -r.qty_shipped AS qty, -r.extended_price AS refund,
    s.invoice_line_id AS sale_line_id, s.dt AS sold, (r.dt - s.dt)::INT AS days_held,
    (-r.qty_shipped * s.extended_price)::DOUBLE / s.qty_shipped AS paid
FROM (FROM lines WHERE NOT is_sale AND qty_shipped < 0 AND item_id IS NOT NULL) r
LEFT JOIN (FROM lines WHERE is_sale AND qty_shipped > 0) s
    ON s.ship_to_id = r.ship_to_id AND s.item_id = r.item_id AND s.dt <= r.dt
QUALIFY row_number() OVER (PARTITION BY r.row_id
    ORDER BY s.dt DESC, s.invoice_line_id DESC, s.loaded_at DESC, s.extended_price DESC NULLS LAST, s.qty_shipped DESC) = 1
