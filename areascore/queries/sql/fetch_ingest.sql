-- uses: final_responses
WITH answers AS (
    SELECT kpi, response_id, json_extract(CASE WHEN NOT failed THEN body END, '$.entries[*]') AS entries
    FROM final_responses
    WHERE kpi IN (SELECT indikator_id FROM indicator_catalog)
      AND kpi NOT IN (SELECT kpi FROM final_responses WHERE failed)
), entries AS (
    SELECT kpi, response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM answers
), readings AS (
    SELECT *, unnest(json_extract(entry, '$.readings[*]')) AS reading,
           generate_subscripts(json_extract(entry, '$.readings[*]'), 1) AS reading_no
    FROM entries
), winners AS (
    SELECT kpi, entry ->> 'municipality_id' AS municipality_id, entry ->> 'municipality' AS municipality,
           entry ->> 'municipality_type' AS municipality_type, reading ->> 'gender' AS gender,
           (entry ->> 'year')::INT AS year, (reading ->> 'value')::DOUBLE AS value, response_id
    FROM readings
    WHERE json_type(reading) = 'OBJECT' AND year BETWEEN 1990 AND 2025 AND municipality_type IN ('K', 'L')
      AND municipality_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kpi, municipality_id, gender, year ORDER BY response_id DESC, entry_no DESC, reading_no DESC
    ) = 1
)
FROM winners QUALIFY count(value) OVER (PARTITION BY kpi) > 0
