-- uses: theme_index
SELECT municipality_id, municipality_type, gender, year, avg(pillar) AS index_value, count(*) AS pillars,
       sum(themes)::BIGINT AS themes, sum(indicators)::BIGINT AS indicators
FROM (
    SELECT municipality_id, municipality_type, gender, year, del,
           avg(index_value) AS pillar, count(*) AS themes, sum(indicators) AS indicators
    FROM theme_index
    GROUP BY ALL
)
GROUP BY ALL
