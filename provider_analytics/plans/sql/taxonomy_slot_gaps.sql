WITH g AS (
  SELECT npi, [taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15] AS slots,
         list_position(list_transform([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: x IS NULL OR x = ''), true) AS first_gap
  FROM providers
)
SELECT npi, CAST(first_gap AS INTEGER) AS first_gap,
       CAST(len(list_filter(list_slice(slots, first_gap + 1, 15), lambda x: x IS NOT NULL AND x <> '')) AS INTEGER) AS hidden_codes
FROM g
WHERE first_gap IS NOT NULL AND len(list_filter(list_slice(slots, first_gap + 1, 15), lambda x: x IS NOT NULL AND x <> '')) > 0
