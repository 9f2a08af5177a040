SELECT account AS pillar FROM account_mapping WHERE mapping_type = 1 GROUP BY account
