WITH to_customers(table_name, column_name, missing_id) AS (
    SELECT 'bank_accounts', 'customer_id', customer_id FROM bank_accounts
    UNION ALL SELECT 'loans', 'customer_id', customer_id FROM loans
    UNION ALL SELECT 'app_users', 'customer_id', customer_id FROM app_users
), to_accounts(table_name, column_name, missing_id) AS (
    SELECT 'transfers', unnest(['from_account_id', 'to_account_id']),
           unnest([from_account_id, to_account_id])
    FROM (SELECT DISTINCT * FROM transfers)
)
SELECT *, count(*) AS n_rows
FROM (SELECT * FROM to_customers ANTI JOIN bank_customers ON customer_id = missing_id
      UNION ALL
      SELECT * FROM to_accounts ANTI JOIN bank_accounts ON account_id = missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
