WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2017-03-01', DATE '2017-05-01', INTERVAL 1 DAY) AS t(d)
)
SELECT day FROM days
