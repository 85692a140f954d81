-- Listed editions without a valid fetch.
SELECT c.edition_id, c.competition_code, c.year,
       CAST(coalesce(s.fetches, 0) AS BIGINT) AS fetches,
       CASE WHEN coalesce(s.fetches, 0) = 0 THEN 'never_fetched' ELSE 'no_valid_fetch' END AS reason
FROM edition_catalog c
LEFT JOIN (SELECT edition_id, count(*) AS fetches, count(*) FILTER (WHERE reason IS NULL) AS valid
           FROM fetch_log GROUP BY edition_id) s USING (edition_id)
WHERE coalesce(s.valid, 0) = 0
