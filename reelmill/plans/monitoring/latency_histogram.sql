WITH
-- with: histogram
FROM histogram
