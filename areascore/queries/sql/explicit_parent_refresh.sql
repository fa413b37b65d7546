-- uses: observation_upsert
SELECT kpi, gender, year, municipality_id, municipality_type, value, standard_value,
       EXISTS (FROM observation_revisions r
               WHERE r.kpi = s.kpi AND r.gender IS NOT DISTINCT FROM s.gender AND r.year = s.year) AS touched
FROM (WITH observations AS (FROM observation_upsert) FROM ($explicit_parent_run)) s
