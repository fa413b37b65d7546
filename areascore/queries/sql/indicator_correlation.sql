-- uses: measured_values
WITH totals AS (
    FROM measured_values WHERE municipality_type = 'K' AND gender = 'T'
)
SELECT year, a.kpi AS kpi_a, b.kpi AS kpi_b, count(*) AS n,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM totals a JOIN totals b USING (year, municipality_id)
WHERE a.kpi < b.kpi
GROUP BY ALL
HAVING n >= 3
