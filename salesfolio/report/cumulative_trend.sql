-- uses: trend_table_build
WITH running AS (
    SELECT cust, tf, date_id,
           (sum(cy) OVER so_far)::DECIMAL(20, 2) AS cy_to_date,
           (sum(py) OVER so_far)::DECIMAL(20, 2) AS py_to_date,
           (sum(cy - py) OVER so_far)::DECIMAL(20, 2) AS gap
    FROM trend_table_build
    WHERE cat = 'all'
    WINDOW so_far AS (PARTITION BY cust, tf ORDER BY date_id)
), stretches AS (
    SELECT *, count(*) FILTER (gap >= 0) OVER (PARTITION BY cust, tf ORDER BY date_id) AS stretch FROM running
)
SELECT * EXCLUDE (stretch),
       (count(*) FILTER (gap < 0) OVER (PARTITION BY cust, tf, stretch ORDER BY date_id))::INT AS behind_for
FROM stretches
