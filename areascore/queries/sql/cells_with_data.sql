-- The usable cells of indicators that have a value.
-- uses: usable_cells
SELECT * FROM usable_cells WHERE kpi IN (SELECT kpi FROM usable_cells WHERE value IS NOT NULL)
