-- uses: usable_cells
SELECT kpi, gender, source + age AS year, municipality_id, arg_min(value, age) AS value, max(source) AS source_year
FROM (
    SELECT kpi, gender, year AS source, municipality_id, value, unnest([0, 1, 2, 3]) AS age
    FROM usable_cells
    WHERE value IS NOT NULL
)
WHERE source + age <= 2025
GROUP BY ALL
