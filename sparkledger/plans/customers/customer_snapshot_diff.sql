-- uses: customer_merge_stream
SELECT * FROM (
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'inserted'
                WHEN n.customer_id IS NULL THEN 'deleted' ELSE 'updated' END AS difference,
           CASE WHEN difference = 'updated' THEN concat_ws(',',
               if(o.customer_name IS DISTINCT FROM n.customer_name, 'customer_name', NULL),
               if(o.age IS DISTINCT FROM n.age, 'age', NULL),
               if(o.interest_rate IS DISTINCT FROM n.interest_rate, 'interest_rate', NULL),
               if(o.balance IS DISTINCT FROM n.balance, 'balance', NULL),
               if(o.is_vip IS DISTINCT FROM n.is_vip, 'is_vip', NULL),
               if(o.country_code IS DISTINCT FROM n.country_code, 'country_code', NULL))
           END AS changed_columns
    FROM bank_customers o FULL JOIN customer_merge_stream n USING (customer_id)
)
WHERE changed_columns IS DISTINCT FROM ''
