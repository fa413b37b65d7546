-- uses: observations_as_of
SELECT kpi, gender, year, municipality_id, municipality_type, value, standard_value, maxar,
       DATE '2026-04-01' AS datum_hamtad
FROM (WITH observations AS (FROM observations_as_of) FROM ($indicator_scores))
