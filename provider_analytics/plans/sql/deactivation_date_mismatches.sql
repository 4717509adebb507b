WITH pairs AS (
  SELECT d.npi, CASE WHEN regexp_full_match(d.deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d.deactivation_date, '%m/%d/%Y') AS DATE) END AS report_date, CASE WHEN regexp_full_match(p.deactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(p.deactivation_date, '%m/%d/%Y') AS DATE) END AS registry_date
  FROM deactivations d JOIN providers p ON p.npi = d.npi
)
SELECT npi, report_date, registry_date, CAST(count(*) AS BIGINT) AS pairs
FROM pairs WHERE report_date IS DISTINCT FROM registry_date
GROUP BY npi, report_date, registry_date
