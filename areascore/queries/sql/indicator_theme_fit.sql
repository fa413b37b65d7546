-- uses: indexable_scores
WITH municipal AS (
    FROM indexable_scores WHERE municipality_type = 'K'
), other_aspects AS (
    SELECT own.kpi, own.gender, own.year, own.del, own.tema, own.municipality_id, own.standard_value, other.aspekt,
           avg(other.standard_value) AS aspect_value
    FROM municipal own LEFT JOIN municipal other
      ON other.municipality_id = own.municipality_id AND other.gender IS NOT DISTINCT FROM own.gender
     AND other.year = own.year AND other.del = own.del AND other.tema = own.tema AND other.kpi <> own.kpi
    GROUP BY ALL
), rests AS (
    SELECT kpi, gender, year, del, tema, avg(aspect_value) AS rest,
           CASE WHEN count(aspect_value) > 0 THEN standard_value END AS own
    FROM other_aspects
    GROUP BY kpi, gender, year, del, tema, municipality_id, standard_value
)
SELECT kpi, gender, year, del, tema, count(rest) AS areas,
       CASE WHEN count(rest) >= 3 AND least(max(own) - min(own), max(rest) - min(rest)) >= 1e-6
            THEN corr(own, rest) END AS correlation
FROM rests
GROUP BY kpi, gender, year, del, tema
