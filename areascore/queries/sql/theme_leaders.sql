-- uses: latest_theme_index
SELECT gender, del, tema, side,
       (row_number() OVER (
           PARTITION BY gender, del, tema, side
           ORDER BY round(index_value, 9) * CASE side WHEN 'top' THEN -1 ELSE 1 END, municipality_id
       ))::INT AS position,
       municipality_id, index_value
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM latest_theme_index WHERE municipality_type = 'K')
QUALIFY position <= 10
