WITH flags AS (
  SELECT programstageinstanceid, MAX(CASE WHEN dataelementid = 2677 AND value IS NOT NULL THEN 1 ELSE 0 END) AS saving
  FROM trackedentitydatavalue GROUP BY programstageinstanceid
)
SELECT CAST(year(e.executiondate) AS INTEGER) AS year, e.status, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE f.saving = 1) AS with_saving, COUNT(*) FILTER (WHERE f.saving IS NULL) AS without_values
FROM programstageinstance e LEFT JOIN flags f ON f.programstageinstanceid = e.programstageinstanceid
GROUP BY ALL
