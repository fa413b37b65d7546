-- uses: base_snapshot_build
SELECT (row_number() OVER (ORDER BY kpi, gender NULLS LAST, year, municipality_id))::INT AS position, *
FROM base_snapshot_build
QUALIFY position <= 6
