WITH RECURSIVE links AS (
    SELECT DISTINCT a.account, b.account AS neighbour
    FROM account_mapping a JOIN account_mapping b USING (manager_uid)
    WHERE a.account <> b.account
),
reached AS (
    SELECT account, account AS origin FROM account_mapping WHERE account IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (account) WHERE origin < neighbour
),
named AS (SELECT account, min(origin) AS group_name FROM reached GROUP BY account),
sizes AS (
    SELECT
        group_name,
        count(DISTINCT account) AS group_accounts,
        count(DISTINCT manager_uid) AS group_managers
    FROM named JOIN account_mapping USING (account)
    GROUP BY group_name
)
SELECT account, group_name, group_accounts, group_managers FROM named JOIN sizes USING (group_name)
