SELECT code, country_name, count(DISTINCT c.customer_id) AS n_customers,
       count(DISTINCT c.customer_id) FILTER (is_vip = 'Y') AS n_vip,
       coalesce(sum(a.balance), 0) AS deposits, round(deposits * 0.0125)::BIGINT AS deposits_eur,
       if(population > 0, n_customers * 1000000 / population, NULL) AS per_million
FROM countries
LEFT JOIN bank_customers c ON country_code = code
LEFT JOIN bank_accounts a ON a.customer_id = c.customer_id
GROUP BY code, country_name, population
