-- uses: payments
SELECT from_account_id,
       (row_number() OVER (PARTITION BY from_account_id
                           ORDER BY sum(amount) DESC, to_account_id))::INT AS payee_rank,
       to_account_id, count(*) AS n_payments, sum(amount) AS total_amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY from_account_id) AS share
FROM payments
GROUP BY from_account_id, to_account_id
QUALIFY payee_rank <= 3
