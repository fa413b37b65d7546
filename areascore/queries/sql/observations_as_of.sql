-- The observations with the revisions that had been received by the cut-off.
SELECT kpi, municipality_id, municipality, municipality_type, gender, year, value
FROM (
    SELECT *, false AS withdrawn FROM observations
    UNION ALL BY NAME
    FROM observation_revisions WHERE received_at < TIMESTAMP '2026-04-01'
)
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY kpi, municipality_id, gender, year ORDER BY published_at DESC NULLS LAST, revision_id DESC
) = 1
