-- The try that decides each recorded page: the first good one of three, or else a failed one.
-- Later pages get higher ids.
WITH tries AS (
    SELECT *, coalesce(
               http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END, '$.entries') = 'ARRAY', false
           ) AS good
    FROM service_recording
    QUALIFY row_number() OVER (PARTITION BY kpi, page ORDER BY answer_id) <= 3
), deciding AS (
    FROM tries QUALIFY row_number() OVER (PARTITION BY kpi, page ORDER BY good DESC, answer_id) = 1
)
SELECT row_number() OVER (ORDER BY kpi, page) AS response_id, answer_id AS request_id, kpi, http_status, body
FROM deciding
