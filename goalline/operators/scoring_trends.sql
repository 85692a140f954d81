-- Scoring profile per edition from match scores.
SELECT edition_id, year, count(*) AS matches,
       CAST(sum(goals1 + goals2) AS BIGINT) AS total_goals,
       round(avg(goals1 + goals2) * 100) / 100 AS goals_per_match,
       count(*) FILTER (WHERE winner IS NULL) AS draws,
       round(count(*) FILTER (WHERE winner IS NULL) / count(*) * 1000) / 1000 AS draw_rate,
       count(*) FILTER (WHERE decided_by = 'extra time') AS decided_in_extra_time,
       count(*) FILTER (WHERE decided_by = 'penalties') AS decided_on_penalties
FROM match_outcomes GROUP BY edition_id, year
