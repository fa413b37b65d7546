-- uses: effective_revisions, measured_values
SELECT revision_id, r.kpi, municipality_id, r.municipality_type, r.gender, r.year, value, lo, hi,
       CASE WHEN value < lo THEN 'below' ELSE 'above' END AS side
FROM effective_revisions r
JOIN (
    SELECT kpi, municipality_type, gender, year, min(value) AS lo, max(value) AS hi FROM measured_values GROUP BY ALL
) b
  ON b.kpi = r.kpi AND b.municipality_type = r.municipality_type AND b.gender IS NOT DISTINCT FROM r.gender
 AND b.year = r.year
WHERE value < lo OR value > hi
