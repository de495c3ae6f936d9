-- uses: payments
SELECT transfer_id, count(*) OVER sent AS sent_count, sum(amount) OVER sent AS sent_amount,
       count(*) OVER received AS received_count, sum(amount) OVER received AS received_amount
FROM payments
WINDOW sent AS (PARTITION BY from_account_id ORDER BY epoch_us(requested_at)
                RANGE 86399999999 PRECEDING),
       received AS (PARTITION BY to_account_id ORDER BY epoch_us(requested_at)
                    RANGE 86399999999 PRECEDING)
