-- uses: payments
SELECT transfer_id, lag(transfer_id) OVER alike AS previous_transfer_id,
       epoch_us(requested_at) - epoch_us(lag(requested_at) OVER alike) AS gap_micros, amount
FROM payments
WINDOW alike AS (
    PARTITION BY from_account_id, to_account_id, amount ORDER BY requested_at, transfer_id)
QUALIFY gap_micros <= 60000000
