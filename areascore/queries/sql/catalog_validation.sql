SELECT issue, line_no, indikator_id, aspekt
FROM (
    SELECT *, unnest([
        CASE WHEN indikator_id IS NULL THEN 'missing_id' END,
        CASE WHEN indikator_id LIKE ' %' OR indikator_id LIKE '% ' THEN 'padded_id' END,
        CASE WHEN EXISTS (FROM indicator_catalog o WHERE o.indikator_id = c.indikator_id AND o.line_no <> c.line_no)
             THEN 'repeated_id' END,
        CASE WHEN indikator_namn IS NULL THEN 'missing_name' END,
        CASE WHEN EXISTS (FROM indicator_catalog o
                          WHERE o.indikator_namn = c.indikator_namn AND o.indikator_id <> c.indikator_id)
             THEN 'shared_name' END,
        CASE WHEN omvand_skala IS NULL OR omvand_skala NOT IN (0, 1) THEN 'bad_direction' END,
        CASE WHEN log IS NULL OR log NOT IN (0, 1) THEN 'bad_log' END,
        CASE WHEN NOT EXISTS (FROM aspect_taxonomy t WHERE t.aspekt = c.aspekt) THEN 'unknown_aspect'
             WHEN NOT EXISTS (FROM aspect_taxonomy t
                              WHERE t.aspekt = c.aspekt AND t.tema IS NOT DISTINCT FROM c.tema
                                AND t.del IS NOT DISTINCT FROM c.del AND t.sortering IS NOT DISTINCT FROM c.sortering)
             THEN 'taxonomy_mismatch' END
    ]) AS issue
    FROM indicator_catalog c
)
WHERE issue IS NOT NULL
UNION
SELECT 'unused_aspect', NULL, NULL, aspekt
FROM aspect_taxonomy t
WHERE aspekt IS NOT NULL
  AND NOT EXISTS (FROM indicator_catalog c WHERE c.aspekt = t.aspekt AND c.indikator_id IS NOT NULL)
