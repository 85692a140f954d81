-- Editions and matches held by the raw layer, and rejected fetches.
SELECT (SELECT count(*) FROM raw_editions) AS editions,
       (SELECT CAST(coalesce(sum(match_count), 0) AS BIGINT) FROM raw_editions) AS matches,
       (SELECT count(*) FROM fetch_log WHERE reason IS NOT NULL) AS rejected
