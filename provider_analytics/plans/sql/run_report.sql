WITH most AS (
  SELECT state, CAST(count(*) AS BIGINT) AS n FROM providers WHERE len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '103T'))) > 0
  GROUP BY state ORDER BY n DESC, state ASC NULLS LAST LIMIT 1
),
sizes AS (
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
lookup AS (
  SELECT code, max(classification) AS classification FROM taxonomy GROUP BY code
), phys AS (
  SELECT row_number() OVER () AS rid, * FROM providers WHERE len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '20'))) > 0 AND TRUE
), slots AS (
  SELECT rid, state, 1 AS slot, taxonomy_code_1 AS code FROM phys
  UNION ALL
  SELECT rid, state, 2 AS slot, taxonomy_code_2 AS code FROM phys
  UNION ALL
  SELECT rid, state, 3 AS slot, taxonomy_code_3 AS code FROM phys
  UNION ALL
  SELECT rid, state, 4 AS slot, taxonomy_code_4 AS code FROM phys
  UNION ALL
  SELECT rid, state, 5 AS slot, taxonomy_code_5 AS code FROM phys
  UNION ALL
  SELECT rid, state, 6 AS slot, taxonomy_code_6 AS code FROM phys
  UNION ALL
  SELECT rid, state, 7 AS slot, taxonomy_code_7 AS code FROM phys
  UNION ALL
  SELECT rid, state, 8 AS slot, taxonomy_code_8 AS code FROM phys
  UNION ALL
  SELECT rid, state, 9 AS slot, taxonomy_code_9 AS code FROM phys
  UNION ALL
  SELECT rid, state, 10 AS slot, taxonomy_code_10 AS code FROM phys
  UNION ALL
  SELECT rid, state, 11 AS slot, taxonomy_code_11 AS code FROM phys
  UNION ALL
  SELECT rid, state, 12 AS slot, taxonomy_code_12 AS code FROM phys
  UNION ALL
  SELECT rid, state, 13 AS slot, taxonomy_code_13 AS code FROM phys
  UNION ALL
  SELECT rid, state, 14 AS slot, taxonomy_code_14 AS code FROM phys
  UNION ALL
  SELECT rid, state, 15 AS slot, taxonomy_code_15 AS code FROM phys
), gaps AS (
  SELECT rid, min(slot) AS first_gap FROM slots WHERE code IS NULL OR code = '' GROUP BY rid
), read_codes AS (
  SELECT s.rid, s.state, s.slot, s.code
  FROM slots s LEFT JOIN gaps g ON g.rid = s.rid
  WHERE s.slot < coalesce(g.first_gap, 16) AND s.code IS NOT NULL AND s.code <> ''
), classified AS (
  SELECT r.rid, r.state, r.slot, r.code,
         CASE WHEN l.code IS NULL THEN error('unknown taxonomy code ' || r.code) ELSE l.classification END AS classification
  FROM read_codes r LEFT JOIN lookup l ON l.code = r.code
), row_classes AS (
  SELECT DISTINCT rid, state, classification FROM classified
), counts AS (
  SELECT state, classification, CAST(count(*) AS BIGINT) AS n FROM row_classes GROUP BY state, classification
),
top AS (
  SELECT state, classification, n FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, classification ASC NULLS LAST) AS rk FROM counts
  ) WHERE rk = 1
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
SELECT 'most_psychologists' AS report, CAST((SELECT count(*) FROM most) AS BIGINT) AS data_rows
UNION ALL SELECT 'practices_with_3_physicians', CAST(1 AS BIGINT)
UNION ALL SELECT 'top_classifications_per_state', (SELECT CAST(count(*) AS BIGINT) FROM top WHERE state IS NOT NULL)
UNION ALL SELECT 'dist.csv', (SELECT CAST(count(*) AS BIGINT) FROM dist)
UNION ALL SELECT 'practices_over_time.csv', (SELECT CAST(count(DISTINCT state) AS BIGINT) FROM headcount)
