-- uses: payments
WITH RECURSIVE shares AS (
    SELECT from_account_id, to_account_id,
           sum(amount) / sum(sum(amount)) OVER (PARTITION BY from_account_id) AS share
    FROM payments
    WHERE from_account_id IN (SELECT account_id FROM bank_accounts)
      AND to_account_id IN (SELECT account_id FROM bank_accounts)
    GROUP BY from_account_id, to_account_id
), scores(iteration, account_id, score) AS (
    SELECT 0, account_id, 1 / count(*) OVER () FROM bank_accounts
    UNION ALL
    SELECT iteration + 1, account_id,
           0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * sum(
               if(account_id IN (SELECT from_account_id FROM shares), 0, score)) OVER ()
           ) / count(*) OVER ()
    FROM scores LEFT JOIN (
        SELECT to_account_id AS account_id, sum(score * share) AS inflow
        FROM scores JOIN shares ON from_account_id = scores.account_id
        GROUP BY to_account_id
    ) USING (account_id)
    WHERE iteration < 20
)
SELECT account_id, score FROM scores WHERE iteration = 20
