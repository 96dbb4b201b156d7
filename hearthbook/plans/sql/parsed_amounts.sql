SELECT programstageinstanceid, dataelementid, value, CAST(trim(value) AS DECIMAL(28,6)) AS amount
FROM trackedentitydatavalue WHERE dataelementid IN (2677, 2673)
