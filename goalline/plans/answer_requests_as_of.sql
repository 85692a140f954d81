-- Each edition request answered from the document current at its request time.
SELECT request_id, edition_id, fetch_id,
       CASE WHEN result_rows = 0 THEN 404 ELSE 200 END AS status, result_rows
FROM (SELECT p.request_id, p.edition_id, p.fetch_id,
             CAST(CASE WHEN p.fetch_id IS NULL THEN 0
                       WHEN p.endpoint = 'standings' THEN coalesce(s.n, 0)
                       WHEN p.lim <= 0 THEN 0
                       ELSE least(p.lim, coalesce(c.n, 0)) END AS BIGINT) AS result_rows
      FROM (SELECT q.*,
                   (SELECT f.fetch_id FROM fetch_log f
                    WHERE f.reason IS NULL AND f.edition_id = q.edition_id
                      AND f.landed_at <= q.requested_at
                    ORDER BY f.fetched_at DESC, f.fetch_id DESC LIMIT 1) AS fetch_id
            FROM (SELECT DISTINCT ON (request_id) *, CAST(coalesce(row_limit, 10) AS BIGINT) AS lim
                  FROM report_requests WHERE endpoint IN ('standings', 'scorers')) q) p
      LEFT JOIN (SELECT fetch_id,
                        count(DISTINCT {'g': json_extract_string(m, '$.group'), 't': t}) AS n
                 FROM (SELECT fetch_id, m, unnest([json_extract_string(m, '$.team1'),
                                                   json_extract_string(m, '$.team2')]) AS t
                       FROM fetch_log, unnest(json_extract(payload, '$.matches[*]')) AS e(m)
                       WHERE reason IS NULL AND json_exists(m, '$.group') AND json_exists(m, '$.score'))
                 GROUP BY fetch_id) s USING (fetch_id)
      LEFT JOIN (SELECT fetch_id, count(DISTINCT {'p': json_extract_string(g, '$.name'), 't': t}) AS n
                 FROM (SELECT fetch_id, json_extract_string(m, '$.team1') AS t,
                              CASE WHEN json_type(m, '$.goals1') = 'ARRAY' THEN json_extract(m, '$.goals1[*]') END AS gl, m
                       FROM fetch_log, unnest(json_extract(payload, '$.matches[*]')) AS e(m)
                       WHERE reason IS NULL
                       UNION ALL
                       SELECT fetch_id, json_extract_string(m, '$.team2'),
                              CASE WHEN json_type(m, '$.goals2') = 'ARRAY' THEN json_extract(m, '$.goals2[*]') END, m
                       FROM fetch_log, unnest(json_extract(payload, '$.matches[*]')) AS e(m)
                       WHERE reason IS NULL) x, unnest(x.gl) AS u(g)
                 WHERE NOT coalesce(json_extract_string(g, '$.owngoal') = 'true', false)
                 GROUP BY fetch_id) c USING (fetch_id))
