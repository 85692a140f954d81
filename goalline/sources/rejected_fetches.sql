-- Every fetch that cannot be loaded, with its reason.
SELECT fetch_id, edition_id, fetched_at, http_status, reason
FROM fetch_log WHERE reason IS NOT NULL
