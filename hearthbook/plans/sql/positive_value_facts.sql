WITH
facts AS (
  SELECT d.programstageinstanceid, e.programinstanceid, i.trackedentityinstanceid,
         CAST(d.lastupdated AS DATE) AS report_date, d.lastupdated,
         CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2677) AND d.lastupdated >= TIMESTAMP '2018-01-01' AND d.lastupdated < TIMESTAMP '2019-01-01'
)
SELECT programstageinstanceid, programinstanceid, trackedentityinstanceid, report_date, lastupdated, amount
FROM facts WHERE amount > 0
