WITH d AS (
  SELECT state, CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END AS e, CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END AS x, CASE WHEN regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END AS r FROM providers
)
SELECT state, CAST(count(*) AS BIGINT) AS active
FROM d
WHERE coalesce(e <= DATE '2017-05-07', false)
  AND NOT (coalesce(x <= DATE '2017-05-07', false) AND (r IS NULL OR r > DATE '2017-05-07'))
GROUP BY state
