-- The ratings map after each rated match.
SELECT 0::BIGINT AS i, MAP {}::MAP(VARCHAR, DOUBLE) AS ratings
UNION ALL
SELECT m.i,
       map_concat(st.ratings, MAP {m.team1: r1 + 20.0 * (m.s - ex), m.team2: r2 - 20.0 * (m.s - ex)})
FROM elo_steps st
JOIN elo_matches m ON m.i = st.i + 1,
     LATERAL (SELECT coalesce(st.ratings[m.team1], 1500.0) AS r1,
                     coalesce(st.ratings[m.team2], 1500.0) AS r2) r,
     LATERAL (SELECT 1.0 / (1.0 + pow(10.0, (r.r2 - r.r1) / 400.0)) AS ex) x
