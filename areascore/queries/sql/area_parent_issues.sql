-- uses: area_hierarchy, listed_parents
FROM (
    SELECT municipality_id, municipality, municipality_type, region_group AS guessed_id, parent_id, unnest([
        CASE WHEN parent_id IS NULL THEN 'no_parent' END,
        CASE WHEN parents > 1 THEN 'several_parents' END,
        CASE WHEN parent_id <> region_group THEN 'differs_from_guess' END
    ]) AS issue
    FROM area_hierarchy LEFT JOIN listed_parents USING (municipality_id)
    WHERE municipality_id <> 0
)
WHERE issue IS NOT NULL
