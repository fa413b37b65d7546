-- uses: usable_cells
SELECT (SELECT count(DISTINCT indikator_id) FROM indicator_catalog) AS catalogued,
       count(DISTINCT kpi) AS with_data,
       count(DISTINCT kpi) FILTER (gender IS NOT NULL) AS with_complete_row,
       count(gender) AS complete_rows
FROM usable_cells
WHERE value IS NOT NULL
