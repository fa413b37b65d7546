-- uses: indicator_scores, indicator_coverage
SELECT c.kpi, a.gender, a.municipality_id, c.lagar, c.maxar,
       b.value - a.value AS value_change, b.standard_value - a.standard_value AS score_change,
       CASE WHEN a.omvand_skala IS NULL OR a.omvand_skala NOT IN (0, 1) THEN NULL
            WHEN round(value_change, 9) = 0 THEN 'same'
            WHEN (value_change > 0) = (a.omvand_skala = 0) THEN 'better' ELSE 'worse' END AS trend
FROM indicator_coverage c
JOIN indicator_scores a ON a.kpi = c.kpi AND a.year = c.lagar
JOIN indicator_scores b
  ON b.kpi = c.kpi AND b.year = c.maxar AND b.gender IS NOT DISTINCT FROM a.gender
 AND b.municipality_id = a.municipality_id
WHERE c.lagar <> c.maxar AND a.value IS NOT NULL AND b.value IS NOT NULL
