SELECT storedby, CAST(created AS DATE) AS day, COUNT(*) AS values, COUNT(DISTINCT programstageinstanceid) AS events
FROM trackedentitydatavalue GROUP BY ALL
