-- uses: sales_base, last_purchase
SELECT ship_to_id AS cust, ship_to_id AS custnum, trim(ship_to_name, ' ') AS custname,
       date_created AS established, last_purchased AS lastpurchased, credit_limit AS credit,
       (SELECT terms_desc FROM dim_lookup WHERE lookup_key = terms_key) AS creditterms,
       amount_paid AS pastdue,
       (SELECT freight_desc FROM dim_lookup WHERE lookup_key = freightcode_key) AS freightterms
FROM dim_customer
SEMI JOIN sales_base USING (ship_to_id)
JOIN last_purchase USING (ship_to_id)
LEFT JOIN fact_credit USING (ship_to_id)
