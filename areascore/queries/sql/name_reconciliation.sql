-- uses: base_snapshot_build
WITH listed AS (
    SELECT row_number() OVER (ORDER BY indikator_namn) AS position, indikator_namn AS catalog_name
    FROM (SELECT DISTINCT indikator_namn FROM indicator_catalog WHERE indikator_id IS NOT NULL)
    WHERE indikator_namn IS NOT NULL
), present AS (
    SELECT row_number() OVER (ORDER BY kpi_text NULLS LAST, kpi) AS position, *
    FROM (SELECT DISTINCT kpi, kpi_text FROM base_snapshot_build)
)
SELECT position, catalog_name, kpi, kpi_text, (catalog_name = kpi_text)::INT AS matched,
       count(*) FILTER (catalog_name = kpi_text) OVER () AS matched_total,
       CASE WHEN catalog_name IS NOT NULL THEN EXISTS (FROM present p WHERE p.kpi_text = catalog_name) END AS found
FROM listed FULL JOIN present USING (position)
