WITH loaded AS (
    SELECT * FROM bank_accounts WHERE coalesce(strlen(account_holder), 0) <= 50
), judged AS (
    SELECT *, CASE
        WHEN 1 NOT IN (SELECT account_id FROM loaded) THEN 'source_missing'
        WHEN 1 NOT IN (SELECT account_id FROM loaded WHERE balance >= 5000) THEN 'insufficient'
        WHEN 2 NOT IN (SELECT account_id FROM loaded) THEN 'destination_missing'
        ELSE 'transferred' END AS status
    FROM loaded
)
SELECT account_id, nullif(account_holder, '') AS account_holder,
       (balance + CASE WHEN status IN ('source_missing', 'insufficient') THEN 0
                       WHEN account_id = 1 THEN -5000
                       WHEN account_id = 2 THEN 5000 ELSE 0 END)::DECIMAL(24,8) AS balance,
       status,
       CASE status WHEN 'source_missing' THEN NULL
                   WHEN 'insufficient' THEN 'Insufficient balance in Account ID 1'
                   ELSE 'Transferred ₹5000 from Account ID 1 to Account ID 2' END AS message
FROM judged
