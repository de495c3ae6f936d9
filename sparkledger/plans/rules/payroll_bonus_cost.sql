SELECT department, count(*) AS headcount, count(salary) AS n_paid,
       coalesce(sum(salary), 0) AS payroll,
       coalesce(sum(round(salary * 0.1, 8)), 0) AS bonus_cost,
       list(salary ORDER BY salary NULLS LAST)[(count(salary) + 1) // 2] AS median_salary
FROM employees
GROUP BY department
