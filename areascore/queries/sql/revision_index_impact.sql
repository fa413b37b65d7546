-- uses: observation_upsert
SELECT coalesce(b.municipality_id, a.municipality_id) AS municipality_id,
       coalesce(b.municipality_type, a.municipality_type) AS municipality_type,
       coalesce(b.gender, a.gender) AS gender, coalesce(b.year, a.year) AS year,
       b.index_value AS index_before, a.index_value AS index_after, index_after - index_before AS shift
FROM ($overall_index_run) b
FULL JOIN (WITH observations AS (FROM observation_upsert) FROM ($overall_index_run)) a
  ON a.municipality_id = b.municipality_id AND a.municipality_type = b.municipality_type
 AND a.gender IS NOT DISTINCT FROM b.gender AND a.year = b.year
WHERE shift IS NULL OR abs(shift) > 0.000001
