-- Each request once, with its endpoint label and its duration if that is a measurement.
logged AS (
    SELECT * REPLACE (
        coalesce(endpoint, 'none') AS endpoint,
        CASE WHEN isfinite(duration_s) AND duration_s >= 0 THEN duration_s END AS duration_s)
    FROM (SELECT DISTINCT ON (request_id) * FROM requests)
)
