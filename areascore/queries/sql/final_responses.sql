-- The last try of each request, and whether it failed.
SELECT *, NOT coalesce(
           http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END, '$.entries') = 'ARRAY', false
       ) AS failed
FROM fetch_responses
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_id)
