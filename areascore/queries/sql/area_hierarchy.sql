-- uses: cells_with_data
SELECT *, CASE WHEN regexp_matches(municipality, '[rR]egion') THEN municipality_id
               ELSE municipality_id // 100 END AS region_group
FROM (
    SELECT municipality_id, min(municipality) AS municipality, min(municipality_type) AS municipality_type
    FROM cells_with_data
    GROUP BY municipality_id
)
