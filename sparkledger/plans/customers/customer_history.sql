-- uses: customer_changes
WITH states AS (
    SELECT *, if(change_type = 'delete', 'absent', json_array(
        customer_name, age, interest_rate::VARCHAR, balance::VARCHAR, is_vip, country_code
    )::VARCHAR) AS state
    FROM customer_changes
), effective AS (
    SELECT * FROM states
    QUALIFY state <> lag(state, 1, 'absent') OVER (
        PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT customer_id, count(*) FILTER (state <> 'absent') OVER life AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER life AS valid_to,
       customer_name, age, interest_rate, balance, is_vip, country_code
FROM effective
WINDOW life AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY state <> 'absent'
