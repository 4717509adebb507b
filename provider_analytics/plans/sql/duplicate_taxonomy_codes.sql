SELECT code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT classification) AS BIGINT) AS classifications,
       max(classification) AS chosen
FROM taxonomy GROUP BY code HAVING count(*) >= 2
