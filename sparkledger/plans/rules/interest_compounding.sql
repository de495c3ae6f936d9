WITH RECURSIVE months(account_id, month_no, interest, balance) AS (
    SELECT account_id, 0, NULL::DECIMAL(24,8), balance
    FROM bank_accounts WHERE account_type = 'savings'
    UNION ALL
    SELECT account_id, month_no + 1, round(balance * 1.01, 8) - balance, round(balance * 1.01, 8)
    FROM months WHERE month_no < 12
)
SELECT * FROM months WHERE month_no > 0
