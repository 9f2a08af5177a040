SELECT
    *,
    coalesce(
        greatest(sa_upload_at, mkt_upload_at) > coalesce(generate_at, TIMESTAMP '-infinity'), false
    ) AS needs_generate
FROM ({reports/milestone_board})
WHERE pillar IS NOT NULL
