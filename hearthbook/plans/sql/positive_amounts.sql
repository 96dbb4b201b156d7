SELECT * FROM (
  SELECT programstageinstanceid, lastupdated, CAST(lastupdated AS DATE) AS report_date,
         CAST(trim(value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue WHERE dataelementid = 2677 AND lastupdated IS NOT NULL
) WHERE amount > 0
