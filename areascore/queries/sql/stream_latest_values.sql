-- uses: effective_revisions
SELECT kpi, municipality_id, gender, year, revision_id, published_at, withdrawn, value, count(*) OVER cell AS revisions
FROM effective_revisions
WINDOW cell AS (PARTITION BY kpi, municipality_id, gender, year)
QUALIFY row_number() OVER (cell ORDER BY published_at DESC, revision_id DESC) = 1
