-- Per edition: fetch counts, first and last fetch, current fetch and overtaken fetches.
SELECT f.edition_id,
       count(*) AS fetches,
       count(*) FILTER (WHERE f.reason IS NULL) AS valid_fetches,
       min(f.fetched_at) AS first_fetched_at,
       max(f.fetched_at) AS last_fetched_at,
       any_value(r.fetch_id) AS current_fetch_id,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fetch_log g
                                      WHERE g.edition_id = f.edition_id
                                        AND g.fetched_at > f.fetched_at
                                        AND g.landed_at < f.landed_at)) AS late_rows
FROM fetch_log f LEFT JOIN raw_editions r USING (edition_id)
GROUP BY f.edition_id
