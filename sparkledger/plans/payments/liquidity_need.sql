-- uses: payments
WITH legs AS (
    SELECT transfer_id, requested_at, unnest([from_account_id, to_account_id]) AS account_id,
           unnest([-amount, amount]) AS delta
    FROM payments
), booked AS (
    SELECT *, balance + sum(delta) OVER (
        PARTITION BY account_id ORDER BY requested_at, transfer_id) AS held
    FROM bank_accounts LEFT JOIN legs USING (account_id)
    WHERE balance IS NOT NULL
)
SELECT account_id, least(min(balance), min(held)) AS lowest_balance,
       greatest(-lowest_balance, 0) AS top_up,
       first(transfer_id ORDER BY requested_at, transfer_id)
           FILTER (delta < 0 AND held < 0) AS first_short_transfer_id
FROM booked GROUP BY account_id
