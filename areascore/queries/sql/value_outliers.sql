-- uses: measured_values
FROM (
    SELECT kpi, municipality_type, gender, year, municipality_id, value,
           quantile_cont(value, 0.25) OVER peers AS q1, quantile_cont(value, 0.75) OVER peers AS q3,
           greatest(q1 - value, value - q3) / nullif(q3 - q1, 0) AS excess,
           value = min(value) OVER peers OR value = max(value) OVER peers AS sets_bound
    FROM measured_values
    WINDOW peers AS (PARTITION BY kpi, municipality_type, gender, year)
)
WHERE round(excess, 9) > 3
