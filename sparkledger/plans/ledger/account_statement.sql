-- uses: settled_transfers
WITH legs AS (
    SELECT from_account_id AS account_id, transfer_id, 'debit' AS leg, requested_at,
           -amount AS delta
    FROM settled_transfers WHERE terms = 'standard' AND accepted
    UNION ALL
    SELECT to_account_id, transfer_id, 'credit', requested_at, amount
    FROM settled_transfers WHERE terms = 'standard' AND accepted
)
SELECT account_id, row_number() OVER lines AS line_no, transfer_id, leg, requested_at, delta,
       (balance + sum(delta) OVER lines)::DECIMAL(24,8) AS balance_after
FROM legs JOIN bank_accounts USING (account_id)
WINDOW lines AS (PARTITION BY account_id ORDER BY requested_at, transfer_id, leg DESC)
