-- uses: base_snapshot_build, indicator_coverage
SELECT kpi, year, municipality_id, k.value AS women, m.value AS men, women - men AS gap,
       CASE WHEN k.omvand_skala IS NULL OR k.omvand_skala NOT IN (0, 1) THEN NULL
            WHEN round(gap, 9) = 0 THEN 'neither'
            WHEN (gap > 0) = (k.omvand_skala = 0) THEN 'women' ELSE 'men' END AS favours
FROM base_snapshot_build k JOIN base_snapshot_build m USING (kpi, year, municipality_id)
WHERE k.gender = 'K' AND m.gender = 'M' AND k.value IS NOT NULL AND m.value IS NOT NULL
  AND kpi IN (SELECT kpi FROM indicator_coverage WHERE kon_ford = 1)
