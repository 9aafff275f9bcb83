-- uses: fiscal_window
WITH numbers AS (
    SELECT legacy_customer, ship_to_id,
           customer_key IN (SELECT customer_key FROM fact_sales JOIN fiscal_window ON date_key = invoice_date_key)
               AS bought,
           translate(trim(legacy_customer, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM dim_customer
), judged AS (
    SELECT customer, count(*) AS entries,
           CASE WHEN customer IS NULL OR trim(customer, ' ') = '' THEN 'blank'
                WHEN customer IN (SELECT legacy_customer FROM numbers WHERE bought) THEN 'active'
                WHEN customer IN (SELECT legacy_customer FROM numbers) THEN 'idle'
                WHEN translate(trim(customer, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                     IN (SELECT folded FROM numbers) THEN 'near'
                ELSE 'unknown' END AS status
    FROM report_list
    GROUP BY customer
)
SELECT *, (SELECT count(DISTINCT ship_to_id) FROM numbers
           WHERE legacy_customer = customer AND status IN ('active', 'idle')) AS accounts
FROM judged
