-- uses: fetch_ingest
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
FROM (
    SELECT * EXCLUDE (response_id), true AS refetched FROM fetch_ingest
    UNION
    SELECT o.*, false FROM observations o ANTI JOIN fetch_ingest USING (kpi, year)
)
