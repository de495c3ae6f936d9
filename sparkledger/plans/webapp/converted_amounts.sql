WITH forms AS (
    SELECT DISTINCT event_id,
           CASE WHEN amount_text = '' THEN 0
                WHEN regexp_full_match(amount_text, '-?[0-9]{1,15}(\.[0-9]{1,8})?')
                THEN amount_text::DECIMAL(24,8) END AS amount,
           lower(regexp_replace(currency_text,
                 '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS currency
    FROM ui_events WHERE event_type = 'convert'
)
SELECT event_id,
       round(amount * CASE currency WHEN 'rupees' THEN 0.0125 WHEN 'euro' THEN 80.0 END)::BIGINT
           AS converted,
       CASE currency WHEN 'rupees' THEN 'EUR' WHEN 'euro' THEN 'INR' END AS unit,
       if(unit IS NULL, 'Please enter valid currency: Euro or Rupees', converted || ' ' || unit)
           AS result_text
FROM forms
