SELECT programstageinstanceid, dataelementid, value, storedby, created, lastupdated, providedelsewhere, COUNT(*) AS copies
FROM trackedentitydatavalue GROUP BY ALL HAVING COUNT(*) >= 2
