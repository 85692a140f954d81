-- Stage values outside group and knockout.
SELECT stage AS value, count(*) AS rows FROM staged_matches
WHERE stage IS NOT NULL AND stage NOT IN ('group', 'knockout') GROUP BY stage
