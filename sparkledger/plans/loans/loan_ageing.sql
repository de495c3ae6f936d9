WITH aged AS (
    SELECT *, epoch_us(TIMESTAMP '2025-07-01 12:00:00') - epoch_us(due_date) AS overdue,
           86400000000 AS one_day
    FROM loans
)
SELECT loan_type,
       CASE WHEN overdue IS NULL THEN 'no_date'
            WHEN overdue < -30 * one_day THEN 'later'
            WHEN overdue <= 0 THEN 'due_soon'
            WHEN overdue <= 30 * one_day THEN 'overdue_30'
            WHEN overdue <= 90 * one_day THEN 'overdue_90'
            ELSE 'overdue_older' END AS age_band,
       count(*) AS n_loans, count(*) FILTER (defaulted) AS n_defaulted,
       coalesce(sum(loan), 0)::BIGINT AS total_loan, coalesce(sum(emi), 0)::BIGINT AS total_emi
FROM aged GROUP BY ALL
