-- uses: reported_lines
SELECT * EXCLUDE (qty_shipped, extended_price, loaded_at),
       sum(qty_shipped)::BIGINT AS qty,
       sum(extended_price)::DECIMAL(22, 4) AS sls,
       count(*) AS source_rows,
       max(loaded_at) AS last_loaded
FROM reported_lines
GROUP BY ALL
