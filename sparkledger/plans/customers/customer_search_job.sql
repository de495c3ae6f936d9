WITH terms AS (
    SELECT customer_name AS term FROM loans
    UNION
    SELECT unnest(string_split(customer_name, ' ')) FROM loans
), searches AS (
    SELECT *
    FROM terms,
         (VALUES ('exact'), ('starts_with'), ('ends_with'), ('contains')) modes (match_mode),
         (VALUES (false), (true)) cases (ignore_case)
    WHERE term <> ''
), compared AS (
    SELECT searches.*, customer_id,
           if(ignore_case, lower(term), term) AS wanted,
           if(ignore_case, lower(customer_name), customer_name) AS name
    FROM searches, bank_customers
), matches AS (
    SELECT term, match_mode, ignore_case, customer_id,
           (row_number() OVER (search ORDER BY customer_id) - 1) // 20 AS page_no,
           count(*) OVER search AS total_rows
    FROM compared
    WHERE CASE match_mode
        WHEN 'exact' THEN name = wanted
        WHEN 'starts_with' THEN starts_with(name, wanted)
        WHEN 'ends_with' THEN ends_with(name, wanted)
        ELSE contains(name, wanted)
    END
    WINDOW search AS (PARTITION BY term, match_mode, ignore_case)
)
SELECT term, match_mode, ignore_case, page_no, list(customer_id ORDER BY customer_id) AS customer_ids,
       total_rows, (total_rows + 19) // 20 AS total_pages
FROM matches
GROUP BY ALL
UNION ALL
SELECT term, match_mode, ignore_case, 0, [], 0, 0
FROM searches ANTI JOIN matches USING (term, match_mode, ignore_case)
