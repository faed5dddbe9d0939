-- with: logged
,
bounds AS (
    SELECT unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5',
                   '5.0', '7.5', '10.0', '+Inf']) AS le
),
histogram AS (
    SELECT http_method, endpoint, le, count(*) FILTER (duration_s <= le::DOUBLE) AS bucket_count,
           count(*) AS total_count, sum(duration_s) AS total_sum
    FROM logged CROSS JOIN bounds
    WHERE duration_s IS NOT NULL
    GROUP BY http_method, endpoint, le
)
