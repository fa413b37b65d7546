-- uses: catalog_lines, final_responses, fetch_ingest
SELECT kpi, CASE WHEN failed_requests > 0 THEN 'error' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status,
       responses, requests, failed_requests, row_count
FROM (
    SELECT kpi,
           (SELECT count(*) FROM fetch_responses r WHERE r.kpi = c.kpi) AS responses,
           (SELECT count(*) FROM final_responses r WHERE r.kpi = c.kpi) AS requests,
           (SELECT count(*) FROM final_responses r WHERE r.kpi = c.kpi AND failed) AS failed_requests,
           (SELECT count(*) FROM fetch_ingest r WHERE r.kpi = c.kpi) AS row_count
    FROM catalog_lines c
)
