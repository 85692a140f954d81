-- Fetch ids delivered more than once.
SELECT fetch_id, any_value(edition_id) AS edition_id, count(*) AS copies
FROM edition_docs GROUP BY fetch_id HAVING count(*) > 1
