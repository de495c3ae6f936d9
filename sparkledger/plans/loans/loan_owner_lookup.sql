SELECT loan_id, count(c.customer_id) AS n_matches,
       CASE n_matches WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       if(n_matches = 1, min(c.customer_id), NULL) AS matched_customer_id,
       if(n_matches = 1, min(c.balance), NULL) AS balance
FROM loans l LEFT JOIN bank_customers c ON c.customer_name = nullif(l.customer_name, '')
GROUP BY loan_id
