-- uses: effective_revisions
SELECT kpi, municipality_id, municipality, municipality_type, gender, year,
       CASE WHEN isfinite(value) THEN value END AS value, revision_id
FROM (SELECT *, false AS withdrawn FROM observations UNION ALL BY NAME FROM effective_revisions)
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY kpi, municipality_id, gender, year ORDER BY published_at DESC NULLS LAST, revision_id DESC
) = 1
