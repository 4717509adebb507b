WITH lookup AS (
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
)
SELECT * FROM counts
