-- The landed lines with two valid labels, and the running number of each label.
SELECT
    *,
    TRY_CAST(snapshot_period[1:4] AS INT) * 13 + TRY_CAST(snapshot_period[6:7] AS INT)
        AS snapshot_no,
    TRY_CAST(target_period[1:4] AS INT) * 13 + TRY_CAST(target_period[6:7] AS INT)
        AS target_no
FROM target_landing
WHERE regexp_full_match(snapshot_period, '[0-9]{4}P(0[1-9]|1[0-3])')
    AND regexp_full_match(target_period, '[0-9]{4}P(0[1-9]|1[0-3])')
