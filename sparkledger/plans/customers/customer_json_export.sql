SELECT customer_id, customer_name,
       coalesce((SELECT list({number: account_number, type: account_type, balance: a.balance}
                             ORDER BY account_id)
                 FROM bank_accounts a WHERE a.customer_id = c.customer_id), []) AS account_list,
       coalesce((SELECT list({number: loan_number, type: loan_type, loan: loan, emi: emi,
                              tenure: tenure} ORDER BY loan_id)
                 FROM loans l WHERE l.customer_id = c.customer_id), []) AS loan_list
FROM bank_customers c
