-- All-time record between each pair of teams that met.
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE winner = team_a) AS wins_a,
       count(*) FILTER (WHERE winner = team_b) AS wins_b,
       count(*) FILTER (WHERE winner IS NULL) AS draws,
       CAST(sum(goals_a) AS BIGINT) AS goals_a, CAST(sum(goals_b) AS BIGINT) AS goals_b,
       min(struct_pack(y := year, e := edition_id)).e AS first_edition_id,
       max(struct_pack(y := year, e := edition_id)).e AS last_edition_id
FROM (SELECT CASE WHEN team1 < team2 THEN team1 ELSE team2 END AS team_a,
             CASE WHEN team1 < team2 THEN team2 ELSE team1 END AS team_b,
             CASE WHEN team1 < team2 THEN goals1 ELSE goals2 END AS goals_a,
             CASE WHEN team1 < team2 THEN goals2 ELSE goals1 END AS goals_b,
             winner, edition_id, year
      FROM match_outcomes WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2)
GROUP BY team_a, team_b
