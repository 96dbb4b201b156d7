WITH
facts AS (
  SELECT d.programstageinstanceid, e.programinstanceid, i.trackedentityinstanceid,
         CAST(d.lastupdated AS DATE) AS report_date, d.lastupdated,
         CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2677) AND d.lastupdated IS NOT NULL
),
facts_pos AS (SELECT * FROM facts WHERE amount > 0)
SELECT trackedentityinstanceid, MIN(report_date) AS first_saving_date, MAX(report_date) AS last_saving_date,
       COUNT(DISTINCT report_date) AS saving_days, CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM facts_pos GROUP BY trackedentityinstanceid
