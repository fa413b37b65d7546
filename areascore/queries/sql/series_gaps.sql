-- uses: measured_values
WITH calendar AS (
    SELECT *, row_number() OVER (PARTITION BY kpi, gender ORDER BY year) AS entry,
           count(*) OVER (PARTITION BY kpi, gender) AS entries
    FROM (SELECT DISTINCT kpi, gender, year FROM measured_values)
), missing AS (
    SELECT c.*, s.municipality_id,
           entry - row_number() OVER (PARTITION BY s.kpi, s.gender, s.municipality_id ORDER BY entry) AS run
    FROM (SELECT kpi, gender, municipality_id, list(year) AS held FROM measured_values GROUP BY ALL) s
    JOIN calendar c ON c.kpi = s.kpi AND c.gender IS NOT DISTINCT FROM s.gender
    WHERE NOT list_contains(held, c.year)
)
SELECT kpi, gender, municipality_id, min(year) AS first_year, max(year) AS last_year, count(*) AS missed,
       CASE WHEN min(entry) = 1 THEN 'leading' WHEN max(entry) = max(entries) THEN 'trailing' ELSE 'inner' END AS kind
FROM missing
GROUP BY kpi, gender, municipality_id, run
