-- uses: settled_transfers
WITH days AS (
    SELECT requested_at::DATE AS booking_date,
           count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
           coalesce(sum(amount) FILTER (accepted), 0) AS debited,
           coalesce(sum(amount) FILTER (accepted AND is_credited), 0) AS credited
    FROM settled_transfers WHERE terms = 'standard' GROUP BY ALL
)
SELECT *, debited - credited AS lost,
       (SELECT coalesce(sum(balance), 0) FROM bank_accounts)
           - sum(debited - credited) OVER (ORDER BY booking_date) AS closing_total
FROM days
