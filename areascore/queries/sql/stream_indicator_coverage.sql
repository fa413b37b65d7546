-- uses: observation_upsert
WITH observations AS (FROM observation_upsert)
SELECT kpi, lagar, maxar, kon_ford, value_count FROM ($indicator_coverage)
