-- uses: measured_values
WITH numbered AS (
    SELECT * REPLACE (TRY_CAST(municipality_id AS BIGINT) AS municipality_id)
    FROM measured_values v
    WHERE regexp_full_match(v.municipality_id, '[0-9]+')
)
SELECT c.kpi, c.gender, c.year, c.municipality_id, c.value, count(*) AS members,
       min(k.value) AS member_min, max(k.value) AS member_max, avg(k.value) AS member_mean
FROM numbered c
JOIN numbered k
  ON k.kpi = c.kpi AND k.gender IS NOT DISTINCT FROM c.gender AND k.year = c.year
 AND k.municipality_id // 100 = c.municipality_id
WHERE c.municipality_type = 'L' AND c.municipality_id <> 0 AND k.municipality_type = 'K'
GROUP BY 1, 2, 3, 4, 5
HAVING members >= 2 AND c.value NOT BETWEEN member_min AND member_max
