SELECT npi, CASE WHEN regexp_full_match(deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END AS deactivation_date FROM deactivations
