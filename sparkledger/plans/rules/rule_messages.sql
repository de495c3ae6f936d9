WITH numbers(rule_name, row_id, column_name, old_number, new_number, message) AS (
    SELECT 'senior_discount', customer_id, 'interest_rate', interest_rate, interest_rate - 1,
           concat('1% discount applied for: ', customer_name, ' (Customer ID: ', customer_id, ')')
    FROM bank_customers WHERE age > 60
    UNION ALL
    SELECT 'monthly_interest', account_id, 'balance', balance, round(balance * 1.01, 8),
           'Interest applied for Account ID: ' || account_id
    FROM bank_accounts WHERE account_type = 'savings'
    UNION ALL
    SELECT 'department_bonus', emp_id, 'salary', salary, round(salary * 1.1, 8),
           'Bonus applied to Employee ID: ' || emp_id
    FROM employees WHERE department = 'HR'
)
SELECT rule_name, row_id, column_name,
       regexp_replace(old_number::VARCHAR, '\.?0*$', '') AS old_value,
       regexp_replace(new_number::VARCHAR, '\.?0*$', '') AS new_value,
       old_number IS DISTINCT FROM new_number AS changed, message
FROM numbers
UNION ALL
SELECT 'vip_promotion', customer_id, 'is_vip', is_vip, 'Y', is_vip IS DISTINCT FROM 'Y',
       concat('Promoted to VIP: ', customer_name, ' (Customer ID: ', customer_id, ')')
FROM bank_customers WHERE balance > 10000
