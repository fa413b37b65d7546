-- uses: indicator_scores, gap_fill_documented, catalog_lines
WITH logged AS (
    SELECT * REPLACE (CASE WHEN log = 1 AND value > 0 THEN ln(value) WHEN log <> 1 THEN value END AS value)
    FROM gap_fill_documented JOIN catalog_lines USING (kpi)
), bounded AS (
    SELECT *, min(value) OVER peers AS lo, max(value) OVER peers AS hi
    FROM logged
    WINDOW peers AS (PARTITION BY kpi, municipality_type, gender, year)
), documented AS (
    SELECT *, CASE WHEN lo = hi OR omvand_skala IS NULL OR omvand_skala NOT IN (0, 1) THEN 0
                   WHEN omvand_skala = 0 THEN 100 * ((value - lo) / (hi - lo))
                   ELSE 100 * ((hi - value) / (hi - lo)) END AS score
    FROM bounded
)
SELECT coalesce(a.kpi, b.kpi) AS kpi, coalesce(a.municipality_type, b.municipality_type) AS municipality_type,
       count(standard_value - score) AS in_both,
       count(*) FILTER (score IS NULL) AS only_default,
       count(*) FILTER (standard_value IS NULL) AS only_documented,
       avg(abs(standard_value - score)) AS mean_difference, max(abs(standard_value - score)) AS max_difference
FROM (FROM indicator_scores WHERE standard_value IS NOT NULL) a
FULL JOIN (FROM documented WHERE score IS NOT NULL) b
  ON a.kpi = b.kpi AND a.gender IS NOT DISTINCT FROM b.gender AND a.year = b.year
 AND a.municipality_id = b.municipality_id AND a.municipality_type = b.municipality_type
GROUP BY 1, 2
