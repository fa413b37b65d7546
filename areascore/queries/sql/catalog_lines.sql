-- The line of the catalog that counts for each indicator.
SELECT indikator_id AS kpi, indikator_namn AS kpi_text, del, tema, aspekt, log, omvand_skala
FROM indicator_catalog
WHERE indikator_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indikator_id ORDER BY line_no DESC) = 1
