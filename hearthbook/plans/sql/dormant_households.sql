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
last AS (SELECT trackedentityinstanceid, MAX(report_date) AS last_saving_date FROM facts_pos
         WHERE report_date <= DATE '2021-12-31' GROUP BY ALL)
SELECT trackedentityinstanceid, last_saving_date, CAST(DATE '2021-12-31' - last_saving_date AS INTEGER) AS days_since
FROM last WHERE last_saving_date < DATE '2021-12-31' - INTERVAL 89 DAY
