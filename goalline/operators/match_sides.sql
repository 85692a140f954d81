-- Two team-perspective rows per played match.
SELECT edition_id, year, position, 1 AS side, stage, match_group, team1 AS team, team2 AS opponent,
       score1_ft AS ft_for, score2_ft AS ft_against,
       coalesce(score1_et, score1_ft) AS goals_for, coalesce(score2_et, score2_ft) AS goals_against
FROM staged_matches WHERE played
UNION ALL
SELECT edition_id, year, position, 2, stage, match_group, team2, team1, score2_ft, score1_ft,
       coalesce(score2_et, score2_ft), coalesce(score1_et, score1_ft)
FROM staged_matches WHERE played
