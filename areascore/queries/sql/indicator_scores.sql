-- uses: base_snapshot_build
SELECT * EXCLUDE (lo, hi), CASE
    WHEN lo = hi OR omvand_skala IS NULL OR omvand_skala NOT IN (0, 1) THEN 0
    WHEN omvand_skala = 0 THEN 100 * ((value - lo) / (hi - lo))
    ELSE 100 * ((hi - value) / (hi - lo))
END AS standard_value
FROM (
    SELECT *, min(value) OVER peers AS lo, max(value) OVER peers AS hi
    FROM base_snapshot_build
    WINDOW peers AS (PARTITION BY kpi, municipality_type, gender, year)
)
