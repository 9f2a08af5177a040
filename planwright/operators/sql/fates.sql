-- Every landed line with the way in which promotion treats it.
SELECT
    *,
    CASE
        WHEN (target_period > snapshot_period) IS NOT TRUE THEN 'not_future'
        WHEN customer IS NULL THEN 'no_customer'
        WHEN customer = 'VET_EVET' THEN 'split'
        WHEN product_type IN ('sellable', 'fg') THEN 'priced'
        WHEN product_type = 'ancp' THEN 'passed'
        ELSE 'unlisted_type'
    END AS fate
FROM target_landing
