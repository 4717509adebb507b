WITH slots AS (
  SELECT taxonomy_code_1 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_2 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_3 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_4 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_5 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_6 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_7 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_8 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_9 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_10 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_11 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_12 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_13 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_14 AS code FROM providers
  UNION ALL
  SELECT taxonomy_code_15 AS code FROM providers
)
SELECT code, CAST(count(*) AS BIGINT) AS uses
FROM slots
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT code FROM taxonomy)
GROUP BY code
