SELECT date_trunc('hour', lastupdated) AS window_start, dataelementid, COUNT(*) AS values
FROM trackedentitydatavalue WHERE lastupdated IS NOT NULL GROUP BY ALL
