SELECT kpi, verdict, count(*) AS cells, sum(copies - 1)::BIGINT AS repeats
FROM (
    SELECT kpi, gender, year, municipality_id, count(*) AS copies, CASE
        WHEN kpi NOT IN (SELECT indikator_id FROM indicator_catalog WHERE indikator_id IS NOT NULL) THEN 'uncatalogued'
        WHEN year NOT BETWEEN 1990 AND 2025 THEN 'outside_period'
        WHEN municipality_type IS NULL OR municipality_type NOT IN ('K', 'L') THEN 'other_level'
        WHEN NOT regexp_full_match(municipality_id, '[0-9]+') THEN 'bad_code'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
        ELSE 'ok'
    END AS verdict
    FROM observations
    GROUP BY kpi, gender, year, municipality_id, municipality_type, value
)
GROUP BY ALL
