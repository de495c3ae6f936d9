WITH RECURSIVE origins AS (
    SELECT account_id FROM bank_accounts
    WHERE customer_id IN (SELECT customer_id FROM loans WHERE defaulted)
), chains(account_id, reached_at, hops) AS (
    SELECT account_id, '-infinity'::TIMESTAMP, 0 FROM origins
    UNION ALL
    SELECT to_account_id, min(requested_at), min(hops) + 1
    FROM chains JOIN transfers ON from_account_id = account_id AND requested_at > reached_at
    WHERE amount >= 1000 AND to_account_id <> from_account_id
      AND to_account_id IN (SELECT account_id FROM bank_accounts)
    GROUP BY to_account_id
)
SELECT account_id, min(reached_at) AS reached_at, min(hops) AS hops
FROM chains ANTI JOIN origins USING (account_id)
GROUP BY account_id
