WITH cohort AS (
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
)
SELECT state, event_date AS day, kind, CAST(count(*) AS BIGINT) AS n
FROM ev WHERE event_date BETWEEN DATE '2017-03-01' AND DATE '2017-05-01' GROUP BY ALL
