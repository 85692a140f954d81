-- Staged matches with a NULL team.
SELECT edition_id, position, match_key, round, team1, team2, played
FROM staged_matches WHERE team1 IS NULL OR team2 IS NULL
