-- uses: indexable_scores
SELECT municipality_id, municipality_type, gender, year, kpi,
       1 / (count(DISTINCT del) OVER (PARTITION BY municipality_id, municipality_type, gender, year)
          * count(DISTINCT tema) OVER (PARTITION BY municipality_id, municipality_type, gender, year, del)
          * count(DISTINCT aspekt) OVER (PARTITION BY municipality_id, municipality_type, gender, year, del, tema)
          * count(*) OVER (PARTITION BY municipality_id, municipality_type, gender, year, del, tema, aspekt)) AS weight,
       weight * standard_value AS points
FROM indexable_scores
