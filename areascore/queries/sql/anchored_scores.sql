-- uses: base_snapshot_build
WITH dated AS (
    SELECT *, max(maxar) OVER (PARTITION BY kpi) AS anchor_year FROM base_snapshot_build
), bounded AS (
    SELECT *, min(value) FILTER (gender = 'T' AND year = anchor_year) OVER peers AS lo,
              max(value) FILTER (gender = 'T' AND year = anchor_year) OVER peers AS hi
    FROM dated
    WINDOW peers AS (PARTITION BY kpi, municipality_type)
)
SELECT kpi, gender, year, municipality_id, municipality_type, value, anchor_year, lo, hi, CASE
    WHEN value IS NULL OR lo IS NULL THEN NULL
    WHEN lo = hi OR omvand_skala IS NULL OR omvand_skala NOT IN (0, 1) THEN 0
    WHEN omvand_skala = 0 THEN 100 * ((value - lo) / (hi - lo))
    ELSE 100 * ((hi - value) / (hi - lo))
END AS anchored_score
FROM bounded
