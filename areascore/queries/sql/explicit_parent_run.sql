-- uses: cells_with_data, listed_parents, catalog_lines
WITH with_nation AS (
    SELECT c.*, parent_id IS NOT NULL AS mapped, coalesce(
        parent_id,
        CASE WHEN regexp_matches(municipality, '[rR]egion') THEN municipality_id ELSE municipality_id // 100 END
    ) AS region_group
    FROM cells_with_data c LEFT JOIN listed_parents USING (municipality_id)
    UNION ALL BY NAME
    SELECT kpi, gender, year, 0 AS municipality_id, 'L' AS municipality_type, 0 AS region_group, false AS mapped
    FROM cells_with_data c
    GROUP BY kpi, gender, year
    HAVING min(c.municipality_id) > 0
), filled AS (
    SELECT * REPLACE (CASE
        WHEN value IS NOT NULL THEN value
        WHEN municipality_id = 0
            THEN least(greatest(avg(value) OVER slice, min(value) OVER slice), max(value) OVER slice)
        WHEN municipality_type = 'K'
            THEN least(greatest(avg(value) OVER county, min(value) OVER county), max(value) OVER county)
    END AS value)
    FROM with_nation
    WINDOW slice AS (PARTITION BY kpi, gender, year), county AS (PARTITION BY kpi, gender, year, region_group)
), logged AS (
    SELECT * REPLACE (CASE WHEN log = 1 AND value > 0 THEN ln(value) WHEN log <> 1 THEN value END AS value)
    FROM filled JOIN catalog_lines USING (kpi)
    WHERE filled.value IS NOT NULL
), bounded AS (
    SELECT *, min(value) OVER peers AS lo, max(value) OVER peers AS hi
    FROM logged
    WINDOW peers AS (PARTITION BY kpi, municipality_type, gender, year)
)
SELECT kpi, gender, year, municipality_id, municipality_type, region_group, mapped, value, CASE
    WHEN lo = hi OR omvand_skala IS NULL OR omvand_skala NOT IN (0, 1) THEN 0
    WHEN omvand_skala = 0 THEN 100 * ((value - lo) / (hi - lo))
    ELSE 100 * ((hi - value) / (hi - lo))
END AS standard_value
FROM bounded
