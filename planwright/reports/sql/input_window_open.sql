SELECT *, coalesce(open_period = working_snapshot, false) AS is_open
FROM (
    SELECT open_period, ({operators/example_snapshot}) AS working_snapshot
    FROM input_control
    ORDER BY inserted_at DESC NULLS LAST, open_period DESC NULLS LAST
    LIMIT 1
)
