-- The report's rows, still with the area's number.
-- uses: indicator_scores, area_code_lookup
WITH named AS (
    SELECT s.*, coalesce(c.lan_namn, s.municipality) AS name
    FROM indicator_scores s
    LEFT JOIN county_keys c ON c.lan_kod = s.municipality_id AND c.source_lan_namn = s.municipality
), codes AS (
    SELECT TRY_CAST(m_id_text AS BIGINT) AS municipality_id, municipality AS name,
           arg_max(m_id_text, length(m_id_text)) AS code
    FROM area_code_lookup
    WHERE regexp_full_match(m_id_text, '[0-9]+')
    GROUP BY ALL
)
SELECT municipality_id, kpi_text AS indikator_name, kpi AS number,
       coalesce(code, municipality_id::VARCHAR) || ' ' || name AS region,
       CASE gender WHEN 'T' THEN 'Totalt' WHEN 'K' THEN 'Kvinnor' WHEN 'M' THEN 'Män' ELSE gender END AS kon,
       year AS ar, standard_value AS varde, del, tema, aspekt, kon_ford, maxar, lagar, log, omvand_skala,
       municipality_type AS omrade_typ
FROM named LEFT JOIN codes USING (municipality_id, name)
