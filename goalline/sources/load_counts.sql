-- Editions and matches held by the raw layer.
SELECT count(*) AS editions, CAST(coalesce(sum(match_count), 0) AS BIGINT) AS matches
FROM raw_editions
