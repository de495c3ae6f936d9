-- uses: customer_changes
SELECT transfer_id, a.customer_id,
       CASE change_type WHEN 'save' THEN 'saved' WHEN 'delete' THEN 'deleted'
                        WHEN 'stored' THEN 'stored' ELSE 'unknown' END AS basis,
       if(change_type = 'delete', NULL, is_vip) AS is_vip,
       if(change_type = 'delete', NULL, interest_rate) AS interest_rate
FROM transfers
LEFT JOIN bank_accounts a ON account_id = from_account_id
LEFT JOIN customer_changes c
       ON c.customer_id = a.customer_id AND coalesce(changed_at, '-infinity') <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY transfer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
