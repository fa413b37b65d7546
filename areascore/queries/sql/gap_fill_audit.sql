-- uses: dense_grid, area_hierarchy, base_snapshot_build
WITH fates AS (
    SELECT g.kpi, g.gender, g.year, a.municipality_type,
           CASE WHEN g.value IS NOT NULL THEN 'observed' WHEN b.kpi IS NOT NULL THEN 'filled'
                WHEN g.reported THEN 'dropped' ELSE 'absent' END AS fate
    FROM dense_grid g
    JOIN area_hierarchy a USING (municipality_id)
    LEFT JOIN base_snapshot_build b
      ON b.kpi = g.kpi AND b.gender IS NOT DISTINCT FROM g.gender AND b.year = g.year
     AND b.municipality_id = g.municipality_id
    QUALIFY bool_or(g.reported) OVER (PARTITION BY g.kpi, g.gender, g.year)
)
SELECT *, filled / nullif(observed + filled, 0) AS filled_share
FROM (
    SELECT kpi, gender, year, municipality_type,
           count(*) FILTER (fate = 'observed') AS observed, count(*) FILTER (fate = 'filled') AS filled,
           count(*) FILTER (fate = 'dropped') AS dropped, count(*) FILTER (fate = 'absent') AS absent
    FROM fates
    GROUP BY ALL
)
