-- Matches, played matches and goals of every valid fetch.
SELECT f.fetch_id, f.edition_id, f.fetched_at, f.match_count AS matches,
       CAST(coalesce(p.played, 0) AS INTEGER) AS played, CAST(coalesce(p.goals, 0) AS BIGINT) AS goals,
       f.fetch_id = r.fetch_id AS is_current
FROM fetch_log f
JOIN raw_editions r ON r.edition_id = f.edition_id
LEFT JOIN (SELECT fetch_id, count(*) FILTER (WHERE json_exists(m, '$.score')) AS played,
                  sum(CASE WHEN json_exists(m, '$.score') THEN
                        coalesce({score1_et}, {score1_ft}) + coalesce({score2_et}, {score2_ft}) END) AS goals
           FROM fetch_log, unnest(json_extract(payload, '$.matches[*]')) AS e(m)
           WHERE reason IS NULL GROUP BY fetch_id) p ON p.fetch_id = f.fetch_id
WHERE f.reason IS NULL
