-- uses: effective_revisions
WITH instants AS (
    FROM effective_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY kpi, municipality_id, gender, year, published_at)
), openings AS (
    FROM instants
    WINDOW cell AS (PARTITION BY kpi, municipality_id, gender, year ORDER BY published_at)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER cell OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT kpi, municipality_id, gender, year, row_number() OVER cell AS version_no, revision_id, withdrawn, value,
       published_at AS valid_from, lead(published_at) OVER cell AS valid_to
FROM openings
WINDOW cell AS (PARTITION BY kpi, municipality_id, gender, year ORDER BY published_at)
