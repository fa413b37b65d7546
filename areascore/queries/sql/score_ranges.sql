-- uses: indicator_scores
SELECT kpi_text, municipality_type, gender, year, omvand_skala,
       CASE WHEN bool_and(standard_value IS NOT NULL) THEN min(standard_value) END AS min_score,
       CASE WHEN bool_and(standard_value IS NOT NULL) THEN max(standard_value) END AS max_score,
       CASE WHEN bool_and(value IS NOT NULL) THEN min(value) END AS min_value,
       CASE WHEN bool_and(value IS NOT NULL) THEN max(value) END AS max_value,
       count(*) AS row_count
FROM indicator_scores
GROUP BY ALL
