-- uses: payments
SELECT date_trunc('month', requested_at)::DATE AS month_start,
       least(from_account_id, to_account_id) AS low_account_id,
       greatest(from_account_id, to_account_id) AS high_account_id,
       count(*) AS n_payments, sum(amount) AS gross,
       sum(if(from_account_id < to_account_id, amount, -amount)) AS net
FROM payments GROUP BY ALL
