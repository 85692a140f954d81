-- Matches sharing a match key.
SELECT edition_id, position, match_id, match_key, round, team1, team2,
       count(*) OVER (PARTITION BY match_key) AS copies
FROM staged_matches QUALIFY count(*) OVER (PARTITION BY match_key) > 1
