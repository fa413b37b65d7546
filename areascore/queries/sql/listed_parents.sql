-- The parent that the key tables give each area, and how many different ones they list.
SELECT municipality_id, min(parent_id) AS parent_id, count(DISTINCT parent_id) AS parents
FROM (
    SELECT lan_kod AS municipality_id, lan_kod AS parent_id FROM county_keys
    UNION ALL
    SELECT TRY_CAST(kommun_kod_s AS BIGINT), TRY_CAST(lan_kod_s AS BIGINT)
    FROM municipality_keys
    WHERE regexp_full_match(kommun_kod_s, '[0-9]{1,18}') AND regexp_full_match(lan_kod_s, '[0-9]{1,18}')
      AND TRY_CAST(kommun_kod_s AS BIGINT) NOT IN (SELECT lan_kod FROM county_keys)
)
WHERE municipality_id <> 0
GROUP BY municipality_id
