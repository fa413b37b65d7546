-- uses: usable_cells
SELECT kpi, gender, municipality_id, count(*)::INT AS points, max(year) AS last_year,
       regr_slope(value, year) AS slope,
       avg(value) + regr_slope(value, year) * (max(year) + 1 - avg(year)) AS forecast
FROM (
    FROM usable_cells
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kpi, gender, municipality_id ORDER BY year DESC) <= 6
)
GROUP BY ALL
HAVING points >= 3
