SELECT DISTINCT transfer_id, requested_at::DATE AS booking_date, amount,
       CASE WHEN s.account_id IS NULL THEN 'source_missing'
            WHEN d.account_id IS NULL THEN 'destination_missing'
            WHEN amount IS NULL OR amount < 0 THEN 'invalid_amount' ELSE 'ok' END AS verdict
FROM transfers
LEFT JOIN bank_accounts s ON s.account_id = from_account_id
LEFT JOIN bank_accounts d ON d.account_id = to_account_id
