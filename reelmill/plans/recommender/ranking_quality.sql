WITH kept AS (
    FROM predictions
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND isfinite(prediction)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id, movie_id)
),
placed AS (
    SELECT user_id, rating::DOUBLE AS rating,
           row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, row_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_place
    FROM kept
)
SELECT user_id, count(*) AS n_movies,
       count(*) FILTER (place <= 10 AND rating >= 4) / least(count(*), 10) AS precision_at_10,
       sum(rating / log2(place + 1)) FILTER (place <= 10)
       / sum(rating / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ndcg_at_10
FROM placed
GROUP BY user_id
