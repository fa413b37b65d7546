-- uses: area_hierarchy
WITH key_rows AS (
    SELECT 'K' AS level, TRY_CAST(kommun_kod_s AS BIGINT) AS id, kommun_namn AS name,
           CASE WHEN regexp_full_match(lan_kod_s, '[0-9]+') THEN TRY_CAST(lan_kod_s AS BIGINT) END AS county
    FROM municipality_keys
    WHERE regexp_full_match(kommun_kod_s, '[0-9]+')
    UNION ALL
    SELECT 'L', lan_kod, source_lan_namn, NULL FROM county_keys
), compared AS (
    SELECT municipality_id, municipality, municipality_type, count(id) AS listed,
           count(*) FILTER (name = municipality) AS same_name,
           count(id) FILTER (county IS DISTINCT FROM region_group) AS other_county,
           count(*) OVER (PARTITION BY municipality) AS namesakes
    FROM area_hierarchy LEFT JOIN key_rows ON id = municipality_id AND level = municipality_type
    WHERE municipality_id <> 0
    GROUP BY municipality_id, municipality, municipality_type
)
FROM (
    SELECT municipality_id, municipality, municipality_type, unnest([
        CASE WHEN listed = 0 THEN 'unlisted' WHEN same_name = 0 THEN 'name_differs' END,
        CASE WHEN municipality_type = 'K' AND other_county > 0 THEN 'county_differs' END,
        CASE WHEN namesakes > 1 THEN 'shared_name' END,
        CASE WHEN regexp_matches(municipality, '[rR]egion') = (municipality_type = 'K') THEN 'misleading_name' END
    ]) AS issue
    FROM compared
)
WHERE issue IS NOT NULL
