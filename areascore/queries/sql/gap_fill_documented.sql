-- uses: dense_grid, area_hierarchy
WITH typed AS (
    SELECT kpi, gender, year, municipality_id, a.municipality_type, a.region_group, value,
           CASE WHEN a.municipality_type = 'K' THEN value END AS gift
    FROM dense_grid JOIN area_hierarchy a USING (municipality_id)
), offered AS (
    SELECT *, CASE WHEN municipality_id = 0
                   THEN least(greatest(avg(gift) OVER slice, min(gift) OVER slice), max(gift) OVER slice)
                   ELSE least(greatest(avg(gift) OVER county, min(gift) OVER county), max(gift) OVER county)
              END AS mean,
              CASE WHEN municipality_id = 0 THEN count(gift) OVER slice ELSE count(gift) OVER county END AS givers
    FROM typed
    WINDOW slice AS (PARTITION BY kpi, gender, year), county AS (PARTITION BY kpi, gender, year, region_group)
)
SELECT kpi, gender, year, municipality_id, municipality_type, region_group, coalesce(o.value, mean) AS value,
       CASE WHEN o.value IS NOT NULL THEN 'observed' WHEN municipality_id = 0 THEN 'national_mean'
            ELSE 'county_mean' END AS origin,
       CASE WHEN o.value IS NULL THEN givers END AS donors
FROM offered o
WHERE o.value IS NOT NULL OR givers > 0
