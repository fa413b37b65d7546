-- uses: latest_theme_index
WITH totals AS (
    SELECT *, (rank() OVER (peers ORDER BY round(index_value, 9)) - 1) / count(*) OVER peers AS share_below
    FROM latest_theme_index
    WHERE gender = 'T' AND municipality_id <> 0
    WINDOW peers AS (PARTITION BY municipality_type, del, tema)
), themes AS (
    SELECT (row_number() OVER (ORDER BY min(sortering) NULLS LAST, tema, del))::INT AS position, del, tema
    FROM aspect_taxonomy
    WHERE del IS NOT NULL AND tema IS NOT NULL
    GROUP BY del, tema
), cards AS (
    SELECT *, unnest((SELECT list(t) FROM themes t), recursive := true)
    FROM (SELECT DISTINCT municipality_id, municipality_type FROM totals)
), medians AS (
    SELECT municipality_type, del, tema, median(index_value) AS peer_median FROM totals GROUP BY ALL
)
SELECT municipality_id, municipality_type, position, del, tema, index_value, peer_median, share_below
FROM cards
LEFT JOIN totals USING (municipality_id, municipality_type, del, tema)
LEFT JOIN medians USING (municipality_type, del, tema)
