WITH sizes AS (
  SELECT address_line1, address_line2, city, state, postal_code, country_code, CAST(count(*) AS BIGINT) AS practice_size
  FROM providers
  WHERE len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '20'))) > 0
  GROUP BY ALL
)
SELECT CAST(count(*) AS BIGINT) AS n FROM sizes
