-- One row per listed goal of either side.
SELECT s.edition_id, s.year, s.position, s.match_id, s.match_key, s.side, s.team,
       CAST(g.idx AS INTEGER) AS goal_index, g.g
FROM (SELECT edition_id, year, position, match_id, match_key, 1 AS side, team1 AS team,
             CASE WHEN json_type(m, '$.goals1') = 'ARRAY' THEN json_extract(m, '$.goals1[*]') END AS goals
      FROM staged_matches
      UNION ALL
      SELECT edition_id, year, position, match_id, match_key, 2, team2,
             CASE WHEN json_type(m, '$.goals2') = 'ARRAY' THEN json_extract(m, '$.goals2[*]') END
      FROM staged_matches) s,
     unnest(s.goals) WITH ORDINALITY AS g(g, idx)
