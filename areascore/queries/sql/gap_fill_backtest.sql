-- uses: usable_cells
SELECT kpi, count(estimate) AS tested, count(*) - count(estimate) AS untestable,
       avg(abs(estimate - value)) AS mae, sqrt(avg((estimate - value) ** 2)) AS rmse
FROM (
    SELECT *, avg(value) OVER (
        PARTITION BY kpi, gender, year,
            CASE WHEN regexp_matches(municipality, '[rR]egion') THEN municipality_id ELSE municipality_id // 100 END
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS estimate
    FROM usable_cells
    WHERE value IS NOT NULL
)
WHERE municipality_type = 'K'
GROUP BY kpi
