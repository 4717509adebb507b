SELECT code, max(classification) AS classification FROM taxonomy GROUP BY code
