WITH sizes AS (
  SELECT address_line1, address_line2, city, state, postal_code, country_code, CAST(count(*) AS BIGINT) AS practice_size
  FROM providers
  WHERE len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '20'))) > 0
  GROUP BY ALL
),
dist AS (
  SELECT state,
         CAST(count(*) FILTER (WHERE practice_size = 1) AS BIGINT) AS sole,
         CAST(count(*) FILTER (WHERE practice_size BETWEEN 2 AND 5) AS BIGINT) AS small,
         CAST(count(*) FILTER (WHERE practice_size BETWEEN 6 AND 10) AS BIGINT) AS medium,
         CAST(count(*) FILTER (WHERE practice_size >= 11) AS BIGINT) AS large
  FROM sizes WHERE state IN ('FL', 'TX', 'CA', 'NY') GROUP BY state
),
cohort AS (
  SELECT npi, state, enumeration_date, deactivation_date, reactivation_date
  FROM providers
  WHERE len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '20'))) > 0 AND state IN ('FL', 'TX', 'CA', 'NY')
), events AS (
  SELECT npi, state, 'enumerated' AS kind, CASE WHEN (enumeration_date IS NOT NULL AND enumeration_date <> '' AND (CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END) IS NULL) THEN error('malformed enumeration_date') ELSE CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END END AS event_date, 1 AS delta FROM cohort
  UNION ALL
  SELECT npi, state, 'deactivated', CASE WHEN (deactivation_date IS NOT NULL AND deactivation_date <> '' AND (CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END) IS NULL) THEN error('malformed deactivation_date') ELSE CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END END, -1 FROM cohort
  UNION ALL
  SELECT npi, state, 'reactivated', CASE WHEN (reactivation_date IS NOT NULL AND reactivation_date <> '' AND (CASE WHEN regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END) IS NULL) THEN error('malformed reactivation_date') ELSE CASE WHEN regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END END, 1 FROM cohort
), ev AS (
  SELECT npi, state, kind, event_date, CAST(delta AS INTEGER) AS delta FROM events WHERE event_date IS NOT NULL
),
days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2017-03-01', DATE '2017-05-01', INTERVAL 1 DAY) AS t(d)
),
counted AS (
  SELECT * FROM ev WHERE TRUE
), hc_states AS (
  SELECT DISTINCT state FROM counted WHERE event_date <= DATE '2017-05-01'
), headcount AS (
  SELECT s.state, days.day, CAST(coalesce(sum(c.delta), 0) AS BIGINT) AS headcount
  FROM hc_states s CROSS JOIN days
  LEFT JOIN counted c ON c.state = s.state AND c.event_date <= days.day
  GROUP BY s.state, days.day
)
SELECT 'dist.csv' AS report, state, series, CAST(value AS BIGINT) AS value
FROM (UNPIVOT dist ON sole, small, medium, large INTO NAME series VALUE value)
UNION ALL
SELECT 'practices_over_time.csv', state, strftime(day, '%Y-%m-%d'), headcount FROM headcount
