-- uses: annotated_observations, catalog_lines
WITH with_nation AS (
    SELECT *, CASE WHEN regexp_matches(municipality, '[rR]egion') THEN municipality_id
                   ELSE municipality_id // 100 END AS region_group
    FROM annotated_observations
    UNION ALL BY NAME
    SELECT kpi, gender, year, 0 AS municipality_id, 'Riket' AS municipality, 'L' AS municipality_type,
           0 AS region_group
    FROM annotated_observations a
    GROUP BY kpi, gender, year
    HAVING min(a.municipality_id) > 0
), filled AS (
    SELECT *, CASE
        WHEN value IS NOT NULL THEN value
        WHEN municipality_id = 0
            THEN least(greatest(avg(value) OVER slice, min(value) OVER slice), max(value) OVER slice)
        WHEN municipality_type = 'K'
            THEN least(greatest(avg(value) OVER county, min(value) OVER county), max(value) OVER county)
    END AS filled_value
    FROM with_nation
    WINDOW slice AS (PARTITION BY kpi, gender, year), county AS (PARTITION BY kpi, gender, year, region_group)
)
SELECT kpi, gender, year, municipality, municipality_type,
       CASE WHEN log = 1 AND filled_value > 0 THEN ln(filled_value) WHEN log <> 1 THEN filled_value END AS value,
       lagar, maxar, kon_ford, municipality_id, region_group, kpi_text, del, tema, aspekt, log, omvand_skala,
       DATE '2026-01-02' AS datum_hamtad
FROM filled JOIN catalog_lines USING (kpi)
WHERE filled_value IS NOT NULL
