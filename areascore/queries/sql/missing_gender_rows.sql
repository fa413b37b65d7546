-- uses: indicator_scores
SELECT kpi, kpi_text, year, municipality_id, municipality, municipality_type, value, standard_value
FROM indicator_scores
WHERE gender IS NULL
