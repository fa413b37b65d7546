-- uses: effective_revisions
WITH marked AS (
    SELECT *,
           published_at > lag(published_at) OVER (PARTITION BY kpi ORDER BY published_at) + INTERVAL 30 MINUTE AS opens
    FROM effective_revisions
)
SELECT kpi, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS revisions,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY kpi ORDER BY published_at) AS number FROM marked)
GROUP BY kpi, number
