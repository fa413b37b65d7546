-- uses: theme_index
WITH totals AS (
    FROM theme_index WHERE municipality_type = 'K' AND gender = 'T'
), trials AS (
    SELECT DISTINCT year, del, tema FROM totals
), pillars AS (
    SELECT year, trial.del, trial.tema, municipality_id, t.del AS pillar, avg(index_value) AS whole,
           avg(index_value) FILTER (t.del <> trial.del OR t.tema <> trial.tema) AS reduced
    FROM trials trial JOIN totals t USING (year)
    GROUP BY ALL
), shifts AS (
    SELECT year, del, tema,
           abs(rank() OVER (PARTITION BY year, del, tema ORDER BY round(avg(whole), 9) DESC)
             - rank() OVER (PARTITION BY year, del, tema ORDER BY round(avg(reduced), 9) DESC)) AS shift
    FROM pillars
    GROUP BY year, del, tema, municipality_id
    HAVING count(reduced) > 0
)
SELECT year, del, tema, count(shift) AS municipalities, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM trials LEFT JOIN shifts USING (year, del, tema)
GROUP BY ALL
