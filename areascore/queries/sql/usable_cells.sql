-- The distinct, catalogued observations that are in scope.
SELECT DISTINCT kpi, gender, year, TRY_CAST(municipality_id AS BIGINT) AS municipality_id, municipality,
       municipality_type, CASE WHEN isfinite(value) THEN value END AS value
FROM observations o
WHERE kpi IN (SELECT indikator_id FROM indicator_catalog)
  AND year BETWEEN 1990 AND 2025
  AND municipality_type IN ('K', 'L')
  AND regexp_full_match(o.municipality_id, '[0-9]+')
