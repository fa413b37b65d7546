-- uses: overall_index_run
WITH placed AS (
    SELECT municipality_id, municipality_type, gender, year, index_value,
           rank() OVER (field ORDER BY round(index_value, 9) DESC) AS place, count(*) OVER field AS competitors
    FROM overall_index_run
    WHERE municipality_id <> 0
    WINDOW field AS (PARTITION BY municipality_type, gender, year)
)
SELECT p.*, earlier.place - p.place AS places_gained
FROM placed p
LEFT JOIN placed earlier
  ON earlier.municipality_id = p.municipality_id AND earlier.municipality_type = p.municipality_type
 AND earlier.gender IS NOT DISTINCT FROM p.gender AND earlier.year = p.year - 1
