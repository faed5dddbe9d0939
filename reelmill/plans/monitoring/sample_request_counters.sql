WITH
-- with: logged
,
counts AS (
    SELECT instance, http_method, endpoint, http_status,
           floor(epoch_us(ts) / 10000000)::BIGINT + 1 AS tick_no, count(*) AS n
    FROM logged GROUP BY ALL
),
ticks AS (
    SELECT instance, http_method, endpoint, http_status, unnest(generate_series(first_no, last_no)) AS tick_no
    FROM (SELECT instance, http_method, endpoint, http_status, min(tick_no) AS first_no,
                 max(max(tick_no)) OVER (PARTITION BY instance) AS last_no
          FROM counts GROUP BY 1, 2, 3, 4)
)
SELECT instance, http_method, endpoint, http_status, make_timestamptz(tick_no * 10000000) AS tick,
       sum(n) OVER (
           PARTITION BY instance, http_method, endpoint, http_status ORDER BY tick_no)::BIGINT AS total
FROM ticks LEFT JOIN counts USING (instance, http_method, endpoint, http_status, tick_no)
