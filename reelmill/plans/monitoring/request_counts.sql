WITH
-- with: logged
SELECT http_method, endpoint, http_status, count(*) AS n_requests FROM logged GROUP BY ALL
