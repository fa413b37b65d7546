-- uses: cells_with_data, area_hierarchy
WITH area_years AS (
    SELECT municipality_id, region_group, unnest((SELECT list(DISTINCT year) FROM cells_with_data)) AS year
    FROM area_hierarchy
), frame AS (
    SELECT *, unnest((SELECT list(DISTINCT {'kpi': kpi, 'gender': gender}) FROM cells_with_data), recursive := true)
    FROM area_years
)
SELECT f.kpi, f.gender, f.year, f.municipality_id, f.region_group,
       coalesce(c.municipality_type, CASE WHEN f.municipality_id = 0 THEN 'L' END) AS municipality_type,
       c.value, c.kpi IS NOT NULL AS reported
FROM frame f
LEFT JOIN cells_with_data c
  ON c.kpi = f.kpi AND c.gender IS NOT DISTINCT FROM f.gender AND c.year = f.year
 AND c.municipality_id = f.municipality_id
