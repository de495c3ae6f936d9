-- uses: payments
SELECT a.transfer_id AS first_transfer_id, b.transfer_id AS second_transfer_id,
       c.transfer_id AS third_transfer_id, a.from_account_id AS account_id,
       least(a.amount, b.amount, c.amount) AS ring_amount
FROM payments a
JOIN payments b ON b.from_account_id = a.to_account_id AND b.requested_at > a.requested_at
JOIN payments c ON c.from_account_id = b.to_account_id AND c.requested_at > b.requested_at
WHERE c.to_account_id = a.from_account_id AND c.requested_at <= a.requested_at + INTERVAL 24 HOUR
