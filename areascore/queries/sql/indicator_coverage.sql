-- uses: cells_with_data
SELECT kpi,
       list_min(list_reverse_sort(list(DISTINCT year) FILTER (value IS NOT NULL))[1:6]) AS lagar,
       max(year) FILTER (value IS NOT NULL) AS maxar,
       (count(DISTINCT gender) FILTER (regexp_matches(gender, '[MK]')) = 2)::INT AS kon_ford,
       count(DISTINCT year) FILTER (value IS NOT NULL) AS data_years,
       count(*) AS row_count,
       count(value) AS value_count
FROM cells_with_data
GROUP BY kpi
