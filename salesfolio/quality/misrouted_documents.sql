-- uses: report_accounts, open_quotes, open_projects
WITH lines AS (SELECT cust FROM (FROM open_quotes UNION ALL FROM open_projects) WHERE tf = 'fy')
SELECT * FROM (
    SELECT DISTINCT ship_to_id, customer_id, ship_to_id[:5] AS shown_customer_id,
           (SELECT count(*) FROM lines WHERE cust = customer_id) AS missing_lines,
           (SELECT count(*) FROM lines WHERE cust = ship_to_id[:5]) AS shown_lines
    FROM report_accounts
)
WHERE customer_id <> shown_customer_id AND missing_lines + shown_lines > 0
