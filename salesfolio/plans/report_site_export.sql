-- uses: account_report_build, spend_kpi
SELECT ship_to_id, legacy_customer, cust_data[1].custname AS custname,
       (SELECT cy FROM spend_kpi AS kpi WHERE cust = ship_to_id AND kpi.tf = 'fy' AND kpi.cat = 'all') AS ytd_spend,
       len(cust_data) + len(spend) + len(orders) + len(trend) + len(cat) + len(rcat) + len(vendors) + len(item_sls)
       + len(item_qty) + len(returns) + len(quotes) + len(projects) + len(tf) + len(category) AS elements
FROM account_report_build
