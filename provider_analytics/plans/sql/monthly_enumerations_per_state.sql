WITH d AS (
  SELECT state, CAST(date_trunc('month', CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END) AS DATE) AS month FROM providers
)
SELECT state, month, CAST(count(*) AS BIGINT) AS n FROM d WHERE month IS NOT NULL GROUP BY state, month
