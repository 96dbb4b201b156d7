SELECT dataelementid, COUNT(*) AS rows FROM trackedentitydatavalue
WHERE CAST(lastupdated AS VARCHAR) LIKE '2018%' GROUP BY dataelementid
