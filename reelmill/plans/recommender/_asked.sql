-- Each request for a user's prediction once, with the user it names, if any.
asked AS (
    SELECT request_id, ts,
           CASE WHEN regexp_full_match(segment, '-?[0-9]{1,18}') THEN segment::BIGINT END AS user_id
    FROM (SELECT DISTINCT request_id, ts, split_part(url_path, '/', 3) AS segment FROM requests
          WHERE http_method = 'GET' AND regexp_full_match(url_path, '/predictions/[^/]+/?'))
)
