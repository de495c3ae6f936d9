SELECT change_id, count(c.customer_id) AS n_matches, min(c.customer_id) AS first_customer_id
FROM (SELECT DISTINCT * FROM customer_feed WHERE change_type = 'save') p
LEFT JOIN bank_customers c
       ON (p.customer_name IS NULL OR p.customer_name = c.customer_name)
      AND (p.age IS NULL OR p.age = c.age)
      AND (p.is_vip IS NULL OR p.is_vip = c.is_vip)
      AND (p.country_code IS NULL OR p.country_code = c.country_code)
GROUP BY change_id
