-- uses: base_snapshot_build
SELECT k.kpi, k.gender, k.year, k.municipality_id, k.region_group, k.value,
       c.value AS county_value, n.value AS national_value, count(*) OVER county AS county_size,
       CASE k.omvand_skala WHEN 0 THEN rank() OVER (county ORDER BY round(k.value, 9) DESC)
                           WHEN 1 THEN rank() OVER (county ORDER BY round(k.value, 9)) END AS county_place
FROM base_snapshot_build k
LEFT JOIN base_snapshot_build c
  ON c.kpi = k.kpi AND c.gender IS NOT DISTINCT FROM k.gender AND c.year = k.year
 AND c.municipality_type = 'L' AND c.municipality_id = k.region_group
LEFT JOIN base_snapshot_build n
  ON n.kpi = k.kpi AND n.gender IS NOT DISTINCT FROM k.gender AND n.year = k.year AND n.municipality_id = 0
WHERE k.municipality_type = 'K' AND k.value IS NOT NULL
WINDOW county AS (PARTITION BY k.kpi, k.gender, k.year, k.region_group)
