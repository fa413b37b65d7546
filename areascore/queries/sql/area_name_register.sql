-- uses: area_hierarchy
SELECT row_number() OVER (ORDER BY municipality COLLATE sv, municipality_id) AS position,
       municipality, municipality_id, municipality_type, region_group
FROM area_hierarchy
WHERE municipality_id <> 0
