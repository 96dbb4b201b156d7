WITH answers AS (
  SELECT h.organisationunitid, CAST(date_trunc('month', e.executiondate) AS DATE) AS month,
         lower(regexp_replace(d.value, '^\s+|\s+$', '', 'g')) AS answer
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  JOIN trackedentityinstance h ON h.trackedentityinstanceid = i.trackedentityinstanceid
  WHERE d.dataelementid = 2681 AND e.executiondate IS NOT NULL
)
SELECT organisationunitid, month, COUNT(*) FILTER (WHERE answer = 'true') AS attended,
       COUNT(*) FILTER (WHERE answer = 'false') AS absent,
       CAST(COUNT(*) FILTER (WHERE answer = 'true') AS DOUBLE) / COUNT(*) AS rate
FROM answers WHERE answer IN ('true', 'false') GROUP BY organisationunitid, month
