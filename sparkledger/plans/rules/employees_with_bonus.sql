SELECT * REPLACE (round(salary * if(department = 'HR', 1.1, 1), 8)::DECIMAL(24,8) AS salary)
FROM employees
