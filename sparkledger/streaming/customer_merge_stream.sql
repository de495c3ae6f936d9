-- uses: customer_changes
SELECT customer_id, customer_name, age, interest_rate, balance, is_vip, country_code
FROM customer_changes
QUALIFY change_type <> 'delete' AND row_number() OVER (
    PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
