-- Rated matches in replay order, with the result for team 1.
SELECT row_number() OVER (ORDER BY match_date, edition_id, position) AS i, team1, team2, match_date,
       CASE WHEN winner = team1 THEN 1.0 WHEN winner = team2 THEN 0.0 ELSE 0.5 END::DOUBLE AS s
FROM match_outcomes
WHERE match_date IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2
  AND goals1 IS NOT NULL AND goals2 IS NOT NULL
