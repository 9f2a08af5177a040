-- Where each snapshot lies after archiving those before 2024P01.
SELECT
    snapshot_period,
    if(
        regexp_full_match(snapshot_period, '[0-9]{4}P(0[1-9]|1[0-3])')
            AND snapshot_period < '2024P01',
        'archive',
        'live'
    ) AS location,
    count(*) AS row_count,
    coalesce(sum(gsv), 0) AS gsv
FROM target_landing
GROUP BY ALL
