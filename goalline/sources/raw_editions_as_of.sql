-- The raw layer from rows landed by 2026-06-20 00:00 UTC.
SELECT edition_id, year, fetch_id, fetched_at, payload
FROM (SELECT *, row_number() OVER (PARTITION BY edition_id
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM fetch_log
      WHERE reason IS NULL AND landed_at <= TIMESTAMPTZ '2026-06-20 00:00:00+00')
WHERE rn = 1
