-- One row per element of each current document's matches array.
SELECT r.edition_id, r.year, CAST(e.pos AS INTEGER) AS position, e.m,
       coalesce(CASE WHEN json_type(e.m, '$.num') IN ('UBIGINT', 'BIGINT')
                     THEN try_cast(json_extract(e.m, '$.num') AS BIGINT)
                     WHEN json_type(e.m, '$.num') = 'VARCHAR'
                          AND regexp_full_match(json_extract_string(e.m, '$.num'), '[0-9]+')
                     THEN try_cast(json_extract_string(e.m, '$.num') AS BIGINT) END,
                e.pos) AS match_id
FROM raw_editions r,
     unnest(json_extract(r.payload, '$.matches[*]')) WITH ORDINALITY AS e(m, pos)
