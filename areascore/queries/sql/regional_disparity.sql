-- uses: measured_values
WITH placed AS (
    SELECT kpi, gender, year, value, avg(value) OVER slice AS slice_mean,
           avg(value) OVER (PARTITION BY kpi, gender, year, TRY_CAST(municipality_id AS BIGINT) // 100) AS county_mean,
           value * count(*) OVER (slice ORDER BY value) - sum(value) OVER (slice ORDER BY value) AS above_lower
    FROM measured_values
    WHERE municipality_type = 'K' AND regexp_full_match(municipality_id, '[0-9]+')
    WINDOW slice AS (PARTITION BY kpi, gender, year)
)
SELECT kpi, gender, year, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS spread,
       CASE WHEN min(value) >= 0 AND max(value) > 0 THEN sum(above_lower) / (count(*) * sum(value)) END AS gini,
       CASE WHEN min(value) < max(value)
            THEN sum((county_mean - slice_mean) ** 2) / sum((value - slice_mean) ** 2) END AS between_share
FROM placed
GROUP BY ALL
