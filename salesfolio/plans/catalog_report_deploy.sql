-- uses: trend_table_build, account_report_build, category_names, fiscal_window
WITH built AS (
    SELECT origin, ship_to_id, list_sum([kpi.cy FOR kpi IN spend IF kpi.tf = 'fy' AND kpi.cat = 'all']) AS spend
    FROM account_report_build
), stored (table_name, origin, account, spend) AS (
    SELECT 'report_dataset', * FROM built
    UNION ALL
    SELECT 'published_report', * FROM built
    UNION ALL
    SELECT 'published_report', origin, ship_to_id, list_sum([
        (kpi ->> 'cy')::DECIMAL(20, 2) FOR kpi IN json_extract(try_cast(spend AS JSON), '$[*]')
        IF (kpi ->> 'tf') = 'fy' AND (kpi ->> 'cat') = 'all'])
    FROM harmonized_dataset
    UNION ALL
    SELECT 'trend', NULL, cust, if(tf = 'fy' AND cat = 'all', cy, 0) FROM trend_table_build
    UNION ALL
    SELECT 'month_starts', NULL, NULL, 0
    FROM (SELECT DISTINCT mm, unnest(range((SELECT count(cat) + 1 FROM category_names))) FROM fiscal_window WHERE fy = 'CY')
)
SELECT table_name, origin, account, count(*) AS table_rows, coalesce(sum(spend), 0)::DECIMAL(20, 2) AS ytd_spend
FROM stored
GROUP BY ALL
