WITH RECURSIVE
-- with: valid_ratings
,
links AS (SELECT DISTINCT user_id, movie_id FROM valid_ratings),
arcs AS (
    SELECT 'user' AS side, user_id AS id, 'movie' AS to_side, movie_id AS to_id FROM links
    UNION ALL
    SELECT 'movie', movie_id, 'user', user_id FROM links
),
-- Every node passes on the lowest user id it has heard of, until none hears of a lower one.
lowest (side, id, component) USING KEY (side, id) AS (
    SELECT side, id, min(CASE WHEN side = 'user' THEN id ELSE to_id END) FROM arcs GROUP BY side, id
    UNION ALL
    SELECT to_side, to_id, min(news.component)
    FROM lowest news
    JOIN arcs ON arcs.side = news.side AND arcs.id = news.id
    JOIN recurring.lowest known ON known.side = to_side AND known.id = to_id
    WHERE news.component < known.component
    GROUP BY to_side, to_id
)
SELECT side, id, component,
       count(*) FILTER (side = 'user') OVER (PARTITION BY component) AS n_users,
       count(*) FILTER (side = 'movie') OVER (PARTITION BY component) AS n_movies
FROM lowest
