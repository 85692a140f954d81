-- One row per distinct fetch, classified: reason is NULL for a valid fetch.
SELECT fetch_id, edition_id, year, source_path, fetched_at, landed_at, http_status, payload,
       is_json,
       CASE WHEN top_type = 'OBJECT' AND matches_type = 'ARRAY' THEN matches_len END AS match_count,
       CASE WHEN http_status IS NULL OR http_status <> 200 OR payload IS NULL THEN 'unavailable'
            WHEN NOT is_json OR top_type <> 'OBJECT' THEN 'invalid_json'
            WHEN matches_type IS DISTINCT FROM 'ARRAY' OR matches_len = 0 THEN 'no_matches'
       END AS reason
FROM (SELECT f.*,
             CASE WHEN payload IS NOT NULL THEN json_valid(payload) END AS is_json,
             try(json_type(payload)) AS top_type,
             try(json_type(payload, '$.matches')) AS matches_type,
             try(CAST(json_array_length(payload, '$.matches') AS INTEGER)) AS matches_len
      FROM (SELECT DISTINCT * FROM edition_docs) f)
