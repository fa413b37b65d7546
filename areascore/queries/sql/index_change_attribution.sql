-- uses: indicator_scores, index_contributions, overall_index_run
WITH bounded AS (
    SELECT *, min(value) OVER peers AS lo, max(value) OVER peers AS hi
    FROM indicator_scores
    WINDOW peers AS (PARTITION BY kpi, municipality_type, gender, year)
), weighted AS (
    SELECT s.*, c.weight
    FROM bounded s JOIN index_contributions c
      ON s.kpi = c.kpi AND s.year = c.year AND s.municipality_id = c.municipality_id
     AND s.gender IS NOT DISTINCT FROM c.gender
), steps AS (
    SELECT b.municipality_id, b.municipality_type, b.gender, b.year, a.weight,
           a.standard_value AS earlier, b.standard_value AS later, CASE
               WHEN b.value IS NULL THEN a.standard_value
               WHEN a.lo = a.hi OR b.omvand_skala IS NULL OR b.omvand_skala NOT IN (0, 1) THEN 0
               WHEN b.omvand_skala = 0 THEN 100 * ((b.value - a.lo) / (a.hi - a.lo))
               ELSE 100 * ((a.hi - b.value) / (a.hi - a.lo))
           END AS midway
    FROM weighted a JOIN weighted b
      ON a.kpi = b.kpi AND a.year + 1 = b.year AND a.municipality_id = b.municipality_id
     AND a.municipality_type = b.municipality_type AND a.gender IS NOT DISTINCT FROM b.gender
), changes AS (
    SELECT b.municipality_id, b.municipality_type, b.gender, b.year, b.index_value - a.index_value AS index_change,
           count(s.weight) AS shared,
           coalesce(sum(s.weight * (s.midway - s.earlier)), 0) AS from_values,
           coalesce(sum(s.weight * (s.later - s.midway)), 0) AS from_bounds
    FROM overall_index_run a
    JOIN overall_index_run b
      ON a.year + 1 = b.year AND a.municipality_id = b.municipality_id
     AND a.municipality_type = b.municipality_type AND a.gender IS NOT DISTINCT FROM b.gender
    LEFT JOIN steps s
      ON s.year = b.year AND s.municipality_id = b.municipality_id
     AND s.municipality_type = b.municipality_type AND s.gender IS NOT DISTINCT FROM b.gender
    GROUP BY ALL
)
SELECT *, index_change - from_values - from_bounds AS from_composition FROM changes
