WITH
-- with: gains
,
added AS (
    SELECT labels['handler'] AS handler, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ 'epoch') AS hour_start,
           labels['le']::DOUBLE AS bound, sum(gain) AS n
    FROM gains
    WHERE metric = 'http_request_duration_seconds_bucket' AND labels['handler'] IS NOT NULL
      AND regexp_full_match(labels['le'], '\+Inf|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    GROUP BY 1, 2, 3
),
histograms AS (
    SELECT handler, hour_start, max(n) AS n_requests,
           [0] || list(bound ORDER BY bound) AS bounds, [0] || list(n ORDER BY bound) AS counts
    FROM (SELECT * REPLACE (max(n) OVER (PARTITION BY handler, hour_start ORDER BY bound) AS n) FROM added)
    GROUP BY 1, 2
    HAVING isinf(max(bound)) AND isfinite(min(bound)) AND n_requests > 0
),
quantiles AS (
    SELECT *, n_requests * share / 100 AS target,
           list_position(list_transform(counts, lambda n: n >= n_requests * share / 100), true) AS i,
           CASE WHEN isinf(bounds[i]) THEN bounds[i - 1]
                ELSE bounds[i - 1]
                     + (bounds[i] - bounds[i - 1]) * (target - counts[i - 1]) / (counts[i] - counts[i - 1])
           END AS estimate
    FROM histograms CROSS JOIN (VALUES (50), (95)) shares (share)
)
SELECT handler, hour_start, n_requests,
       max(estimate) FILTER (share = 50) AS p50, max(estimate) FILTER (share = 95) AS p95
FROM quantiles
GROUP BY 1, 2, 3
