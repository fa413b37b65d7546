-- uses: base_snapshot_build
SELECT kpi, count(*) AS row_count, count(*) FILTER (omvand_skala = 0) AS rows_normal,
       count(*) FILTER (omvand_skala = 1) AS rows_reversed, count(*) FILTER (gender IS NULL) AS rows_without_gender
FROM base_snapshot_build
GROUP BY kpi
