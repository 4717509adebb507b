WITH phys AS (
  SELECT npi, state, [taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15] AS slots FROM providers WHERE len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '20'))) > 0
), codes AS (
  SELECT npi, state,
         list_slice(slots, 1, coalesce(list_position(list_transform(slots, lambda x: x IS NULL OR x = ''), true) - 1, 15)) AS codes
  FROM phys
)
SELECT npi, state, CAST(unnest(range(1, len(codes) + 1)) AS INTEGER) AS slot, unnest(codes) AS code FROM codes
