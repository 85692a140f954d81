-- Headline figures per edition.
SELECT edition_id, year, matches, total_goals,
       CASE WHEN goals_per_match IS NOT NULL THEN printf('%.2f', goals_per_match) END AS goals_per_match_text,
       draws, CAST(floor(draw_rate * 100 + 0.5) AS BIGINT) AS draw_pct
FROM scoring_trends
