-- uses: base_snapshot_build
SELECT kpi, count(*) FILTER (c.omvand_skala = 0) AS rows_normal, count(*) FILTER (c.omvand_skala = 1) AS rows_reversed,
       b.omvand_skala AS direction_used
FROM base_snapshot_build b JOIN indicator_catalog c ON c.indikator_id = b.kpi
GROUP BY ALL
HAVING rows_normal > 0 AND rows_reversed > 0
