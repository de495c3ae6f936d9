SELECT emp_id, nullif(emp_name, '') AS emp_name, nullif(department, '') AS department,
       round(salary * if(department = 'HR', 1.1, 1), 8)::DECIMAL(24,8) AS salary,
       CASE WHEN department = 'HR' THEN 'Bonus applied to Employee ID: ' || emp_id END AS message
FROM employees
WHERE coalesce(strlen(emp_name), 0) <= 50 AND coalesce(strlen(department), 0) <= 30
