SELECT npi, 'enumeration_date' AS field, enumeration_date AS value FROM providers WHERE (enumeration_date IS NOT NULL AND enumeration_date <> '' AND (CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END) IS NULL)
UNION ALL
SELECT npi, 'deactivation_date' AS field, deactivation_date AS value FROM providers WHERE (deactivation_date IS NOT NULL AND deactivation_date <> '' AND (CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END) IS NULL)
UNION ALL
SELECT npi, 'reactivation_date' AS field, reactivation_date AS value FROM providers WHERE (reactivation_date IS NOT NULL AND reactivation_date <> '' AND (CASE WHEN regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END) IS NULL)
