WITH RECURSIVE
-- with: valid_ratings
,
links AS (SELECT DISTINCT user_id, movie_id FROM valid_ratings),
-- Each pass keeps the links whose two ends have five; `settled` marks a pass that dropped none.
passes (user_id, movie_id, settled) AS (
    SELECT *, false FROM links
    UNION ALL
    SELECT user_id, movie_id, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id),
                        count(*) OVER (PARTITION BY movie_id)) >= 5 AS stays
        FROM passes WHERE NOT settled)
    QUALIFY stays
),
marked AS (
    SELECT user_id, movie_id, settled
    FROM links LEFT JOIN (FROM passes WHERE settled) USING (user_id, movie_id)
)
SELECT side, id, count(*) AS n_links, count(settled) AS n_core_links, count(settled) > 0 AS in_core
FROM (SELECT 'user' AS side, user_id AS id, settled FROM marked
      UNION ALL
      SELECT 'movie', movie_id, settled FROM marked)
GROUP BY side, id
