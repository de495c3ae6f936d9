-- The transfers under three sets of terms. Every decision is guessed and then made again from the
-- earlier guesses until none changes, which only the one-after-another result survives.
WITH RECURSIVE requests AS (
    SELECT t.*, s.account_id IS NOT NULL AS has_source, s.balance AS opening,
           d.account_id IS NOT NULL AS has_destination, d.balance IS NOT NULL AS is_credited,
           terms <> 'strict' OR (d.balance IS NOT NULL AND amount >= 0) AS allowed,
           row_number() OVER (PARTITION BY terms
               ORDER BY if(terms = 'on arrival', received_at, requested_at), transfer_id) AS turn
    FROM (SELECT DISTINCT *, unnest(['standard', 'strict', 'on arrival']) AS terms FROM transfers) t
    LEFT JOIN bank_accounts s ON s.account_id = from_account_id
    LEFT JOIN bank_accounts d ON d.account_id = to_account_id
), guesses(attempt, terms, transfer_id, accepted, balance_before, revised) AS (
    SELECT 0, terms, transfer_id, false, NULL::DECIMAL(38,8), true FROM requests
    UNION ALL
    SELECT attempt + 1, terms, transfer_id, coalesce(allowed AND held >= amount, false), held,
           bool_or(coalesce(allowed AND held >= amount, false) <> accepted)
               OVER (PARTITION BY terms)
    FROM (
        SELECT *, opening + coalesce(sum(if(accepted, sign * amount, 0)) OVER (
            PARTITION BY terms, if(sign < 0, from_account_id, to_account_id) ORDER BY turn, sign
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
        FROM (SELECT *, unnest([-1, 1]) AS sign
              FROM guesses JOIN requests USING (terms, transfer_id) WHERE revised)
    )
    WHERE sign < 0
)
SELECT * FROM guesses JOIN requests USING (terms, transfer_id) WHERE NOT revised
