-- DuckDB's edit distance counts bytes, so one edit is spelled out here in characters.
WITH people AS (
    SELECT customer_id, age, country_code, lower(trim(customer_name, ' ')) AS name
    FROM bank_customers WHERE name <> ''
)
SELECT a.customer_id AS low_customer_id, b.customer_id AS high_customer_id,
       (a.name <> b.name)::INT AS distance
FROM people a JOIN people b USING (age, country_code)
WHERE a.customer_id < b.customer_id AND list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2))
    FOR i IN range(length(a.name) + 1)])
