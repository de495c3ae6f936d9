WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_account_id, to_account_id]) AS here,
                    unnest([to_account_id, from_account_id]) AS there
    FROM transfers
    WHERE from_account_id IN (SELECT account_id FROM bank_accounts)
      AND to_account_id IN (SELECT account_id FROM bank_accounts)
), lowest(account_id, group_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM bank_accounts
    UNION ALL
    SELECT there, min(changed.group_id)
    FROM lowest changed
    JOIN links ON here = changed.account_id
    JOIN recurring.lowest known ON known.account_id = there
    WHERE changed.group_id < known.group_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
