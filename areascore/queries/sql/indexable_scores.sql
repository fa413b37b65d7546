-- The scores that enter an index.
-- uses: indicator_scores
SELECT * FROM indicator_scores
WHERE standard_value IS NOT NULL AND del IS NOT NULL AND tema IS NOT NULL AND aspekt IS NOT NULL
