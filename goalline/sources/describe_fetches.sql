-- Each distinct fetch with the shape of its payload.
SELECT fetch_id, edition_id, year, fetched_at, landed_at, http_status, is_json, match_count,
       CAST(octet_length(encode(payload)) AS BIGINT) AS payload_bytes
FROM fetch_log
