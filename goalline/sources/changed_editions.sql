-- Editions whose current fetch changed since 2026-06-01 00:00 UTC.
SELECT n.edition_id, CASE WHEN o.fetch_id IS NULL THEN 'added' ELSE 'replaced' END AS change,
       o.fetch_id AS old_fetch_id, n.fetch_id AS new_fetch_id
FROM raw_editions n
LEFT JOIN (SELECT edition_id, fetch_id
           FROM (SELECT *, row_number() OVER (PARTITION BY edition_id
                                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM fetch_log
                 WHERE reason IS NULL AND landed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00')
           WHERE rn = 1) o USING (edition_id)
WHERE o.fetch_id IS NULL OR o.fetch_id <> n.fetch_id
