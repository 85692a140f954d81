-- Decided outcome per played match.
SELECT edition_id, year, position, match_id, match_key, stage, match_group, round, match_date,
       team1, team2, goals1, goals2,
       CASE WHEN ws = 1 THEN team1 WHEN ws = 2 THEN team2 END AS winner,
       CASE WHEN ws = 1 AND team1 IS NOT NULL THEN team2
            WHEN ws = 2 AND team2 IS NOT NULL THEN team1 END AS loser,
       CASE WHEN score1_p IS NOT NULL THEN 'penalties'
            WHEN score1_et IS NOT NULL THEN 'extra time' ELSE 'full time' END AS decided_by,
       ws AS winner_side
FROM (SELECT *,
             CASE WHEN score1_p IS NOT NULL AND score2_p IS NOT NULL AND score1_p > score2_p THEN 1
                  WHEN score1_p IS NOT NULL AND score2_p IS NOT NULL AND score2_p > score1_p THEN 2
                  WHEN goals1 > goals2 THEN 1
                  WHEN goals2 > goals1 THEN 2 END AS ws
      FROM (SELECT *, coalesce(score1_et, score1_ft) AS goals1, coalesce(score2_et, score2_ft) AS goals2
            FROM staged_matches WHERE played))
