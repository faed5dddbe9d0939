WITH
-- with: scored
SELECT (SELECT count(*) FROM predictions) AS n_rows, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse
FROM scored
