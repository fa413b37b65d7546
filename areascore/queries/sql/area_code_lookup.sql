SELECT row_number() OVER (ORDER BY m_id_text NULLS LAST, municipality NULLS LAST, municipality_type) AS position, *
FROM (
    SELECT lan_kod_s AS m_id_text, lan_namn AS municipality, 'L' AS municipality_type FROM municipality_keys
    UNION
    SELECT kommun_kod_s, kommun_namn, 'K' FROM municipality_keys
)
