-- The distinct finite values of municipalities and counties.
SELECT DISTINCT * FROM observations WHERE municipality_type IN ('K', 'L') AND isfinite(value)
