-- Elo ratings: every team starts at 1500; rated matches are applied one at a
-- time by date, edition and position; the winner's side gains 20 * (S - E).
SELECT e.team, e.rating, c.rated_matches, c.last_match_date
FROM (SELECT unnest(map_keys(ratings)) AS team, unnest(map_values(ratings)) AS rating
      FROM elo_steps WHERE i = (SELECT max(i) FROM elo_steps)) e
JOIN (SELECT team, count(*) AS rated_matches, max(match_date) AS last_match_date
      FROM (SELECT team1 AS team, match_date FROM elo_matches
            UNION ALL SELECT team2, match_date FROM elo_matches)
      GROUP BY team) c USING (team)
