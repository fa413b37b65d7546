-- uses: usable_cells, indicator_coverage
SELECT municipality, municipality_id, kpi, gender, year, municipality_type, value, lagar, maxar, kon_ford
FROM usable_cells JOIN indicator_coverage USING (kpi)
