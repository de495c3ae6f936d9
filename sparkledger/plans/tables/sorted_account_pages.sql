SELECT account_id, place // 20 AS page_no, (place % 20)::INT AS slot, account_holder, balance
FROM (SELECT *, row_number() OVER (ORDER BY balance DESC NULLS LAST, account_id) - 1 AS place
      FROM bank_accounts)
