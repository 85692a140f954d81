-- Goals per match relative to the best edition.
SELECT edition_id, year, goals_per_match,
       CASE WHEN m <> 0 THEN goals_per_match / m END AS relative
FROM scoring_trends, (SELECT max(goals_per_match) AS m FROM scoring_trends)
