SELECT npi,
       CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END AS enumeration_date,
       CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END AS deactivation_date,
       CASE WHEN regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END AS reactivation_date,
       CAST(CAST((enumeration_date IS NOT NULL AND enumeration_date <> '' AND (CASE WHEN regexp_full_match(enumeration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(enumeration_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS INTEGER) + CAST((deactivation_date IS NOT NULL AND deactivation_date <> '' AND (CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS INTEGER) + CAST((reactivation_date IS NOT NULL AND reactivation_date <> '' AND (CASE WHEN regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS INTEGER) AS INTEGER) AS malformed_fields
FROM providers
