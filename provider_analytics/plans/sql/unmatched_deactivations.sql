SELECT d.npi, CAST(count(*) AS BIGINT) AS lines
FROM deactivations d
WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.npi = d.npi)
GROUP BY d.npi
