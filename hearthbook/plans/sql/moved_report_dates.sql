SELECT CAST(year(created) AS INTEGER) AS created_year, CAST(year(lastupdated) AS INTEGER) AS report_year,
       COUNT(*) AS values, CAST(SUM(CAST(trim(value) AS DECIMAL(28,6))) AS DOUBLE) AS amount
FROM trackedentitydatavalue
WHERE dataelementid = 2677 AND lastupdated IS NOT NULL AND CAST(trim(value) AS DECIMAL(28,6)) > 0
  AND CAST(lastupdated AS DATE) <> CAST(created AS DATE)
GROUP BY ALL
