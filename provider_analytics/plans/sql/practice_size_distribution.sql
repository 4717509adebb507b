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
)
SELECT * FROM dist
