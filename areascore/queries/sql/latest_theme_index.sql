-- uses: indexable_scores, indicator_coverage
SELECT municipality_id, municipality_type, gender, del, tema, avg(aspect) AS index_value,
       sum(indicators)::BIGINT AS indicators, min(oldest) AS oldest_year, max(newest) AS newest_year
FROM (
    SELECT municipality_id, municipality_type, gender, del, tema, aspekt,
           avg(standard_value) AS aspect, count(*) AS indicators, min(year) AS oldest, max(year) AS newest
    FROM indexable_scores s JOIN indicator_coverage c ON c.kpi = s.kpi AND c.maxar = s.year
    GROUP BY ALL
)
GROUP BY ALL
