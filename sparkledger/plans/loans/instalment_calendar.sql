SELECT (date_trunc('month', due_date) + to_months(n::INT))::DATE AS month_start, loan_type,
       count(*) AS n_instalments, sum(emi)::BIGINT AS expected_amount,
       count(*) FILTER (n = tenure - 1) AS n_final
FROM (SELECT *, unnest(range(tenure)) AS n FROM loans
      WHERE due_date IS NOT NULL AND emi > 0 AND tenure BETWEEN 1 AND 600)
GROUP BY ALL
