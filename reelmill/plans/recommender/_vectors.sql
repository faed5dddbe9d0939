-- The saved model's vectors that are ten finite numbers.
user_vectors AS (
    SELECT user_id, features::DOUBLE[] AS u FROM user_factors
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
),
movie_vectors AS (
    SELECT movie_id, features::DOUBLE[] AS m FROM movie_factors
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
)
