SELECT loan_id, customer_id, customer_name, due_date,
       concat('Reminder: Loan ID ', loan_id, ' for ', customer_name, ' is due on ',
              upper(strftime(due_date, '%d-%b-%Y'))) AS message
FROM loans
WHERE due_date <= '2025-07-31 12:00:00'
