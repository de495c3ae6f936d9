-- uses: settled_transfers
SELECT transfer_id,
       CASE WHEN NOT has_source THEN 'source_missing'
            WHEN NOT accepted THEN 'insufficient'
            WHEN NOT has_destination THEN 'destination_missing'
            ELSE 'transferred' END AS status,
       balance_before::DECIMAL(24,8) AS balance_before,
       CASE WHEN accepted THEN concat(
                'Transferred ₹', regexp_replace(amount::VARCHAR, '\.?0*$', ''),
                ' from Account ID ', from_account_id, ' to Account ID ', to_account_id)
            WHEN has_source THEN 'Insufficient balance in Account ID ' || from_account_id
       END AS message
FROM settled_transfers WHERE terms = 'standard'
