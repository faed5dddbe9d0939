WITH
-- with: scored
SELECT least(greatest(floor(2 * prediction::DOUBLE), 0), 10)::INT AS band, count(*) AS n_scored,
       avg(prediction::DOUBLE) AS mean_prediction, avg(rating::DOUBLE) AS mean_rating,
       count(*) FILTER (prediction < 0.5 OR prediction > 5) AS n_off_scale
FROM scored
GROUP BY band
