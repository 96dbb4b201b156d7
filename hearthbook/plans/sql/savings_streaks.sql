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
months AS (SELECT DISTINCT trackedentityinstanceid, date_trunc('month', report_date) AS month FROM facts_pos),
idx AS (SELECT *, year(month) * 12 + month(month) AS i FROM months),
isl AS (SELECT *, i - ROW_NUMBER() OVER (PARTITION BY trackedentityinstanceid ORDER BY i) AS island FROM idx),
runs AS (SELECT trackedentityinstanceid, island, COUNT(*) AS len, MIN(month) AS start FROM isl GROUP BY ALL)
SELECT trackedentityinstanceid, CAST(SUM(len) AS INTEGER) AS months_active, CAST(MAX(len) AS INTEGER) AS longest_streak,
       CAST(arg_min(start, (-len, start)) AS DATE) AS streak_start
FROM runs GROUP BY trackedentityinstanceid
