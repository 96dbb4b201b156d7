WITH facts AS (
  SELECT i.trackedentityinstanceid, CAST(d.lastupdated AS DATE) AS report_date,
         TRY_CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2677, 2673) AND d.lastupdated IS NOT NULL
)
SELECT h.trackedentityinstanceid, h.organisationunitid, o.closeddate, COUNT(*) AS values, CAST(SUM(f.amount) AS DOUBLE) AS amount
FROM facts f JOIN trackedentityinstance h ON h.trackedentityinstanceid = f.trackedentityinstanceid
JOIN organisationunit o ON o.organisationunitid = h.organisationunitid
WHERE f.amount > 0 AND o.closeddate IS NOT NULL AND f.report_date > o.closeddate
GROUP BY ALL
