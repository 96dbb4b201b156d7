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
facts_pos AS (SELECT * FROM facts WHERE amount > 0),
daily AS (SELECT trackedentityinstanceid, report_date, SUM(amount) AS daily FROM facts_pos GROUP BY ALL)
SELECT trackedentityinstanceid, report_date, CAST(daily AS DOUBLE) AS daily_amount,
       CAST(SUM(daily) OVER (PARTITION BY trackedentityinstanceid ORDER BY report_date) AS DOUBLE) AS cumulative_amount
FROM daily
