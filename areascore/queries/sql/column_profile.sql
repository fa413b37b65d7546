-- uses: indicator_scores
WITH names AS (
    SELECT unnest(['year', 'value', 'lagar', 'maxar', 'kon_ford', 'municipality_id', 'region_group', 'log',
                   'omvand_skala', 'standard_value']) AS column_name
), entries AS (
    UNPIVOT (
        SELECT COLUMNS(['year', 'value', 'lagar', 'maxar', 'kon_ford', 'municipality_id', 'region_group', 'log',
                        'omvand_skala', 'standard_value'])::DOUBLE
        FROM indicator_scores
    ) ON COLUMNS(*) INTO NAME column_name VALUE entry
)
SELECT column_name, count(entry) AS n, (SELECT count(*) FROM indicator_scores) - count(entry) AS "nulls",
       min(entry) AS minimum, quantile_cont(entry, 0.25) AS q1, quantile_cont(entry, 0.5) AS median,
       avg(entry) AS mean, quantile_cont(entry, 0.75) AS q3, max(entry) AS maximum
FROM names LEFT JOIN entries USING (column_name)
GROUP BY column_name
