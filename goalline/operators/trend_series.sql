-- Scoring trends in year order.
SELECT * FROM scoring_trends ORDER BY year, edition_id
