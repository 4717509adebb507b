WITH flags AS (
  SELECT state, len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '103T'))) > 0 AS psych, len(list_filter([taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15], lambda x: starts_with(x, '20'))) > 0 AS phys FROM providers
)
SELECT state,
       CAST(count(*) FILTER (WHERE psych) AS BIGINT) AS psychologists,
       CAST(count(*) FILTER (WHERE phys) AS BIGINT) AS physicians,
       CAST(count(*) FILTER (WHERE psych AND phys) AS BIGINT) AS both
FROM flags WHERE psych OR phys GROUP BY state
