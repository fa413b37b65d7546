-- Each revision once, without a value if it is a withdrawal or the value is not finite.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(value) AND NOT withdrawn THEN value END AS value)
FROM observation_revisions
