WITH households AS (
  SELECT trackedentityinstanceid AS h, CASE WHEN deleted THEN 'household' END AS outcome FROM trackedentityinstance
),
enrolments AS (
  SELECT i.programinstanceid AS i, coalesce(h.outcome, CASE WHEN i.deleted THEN 'enrolment' END) AS outcome
  FROM programinstance i LEFT JOIN households h ON h.h = i.trackedentityinstanceid
),
events AS (
  SELECT e.programstageinstanceid AS e, coalesce(i.outcome, CASE WHEN e.deleted THEN 'event' END) AS outcome
  FROM programstageinstance e LEFT JOIN enrolments i ON i.i = e.programinstanceid
),
judged AS (
  SELECT 'trackedentityinstance' AS table_name, outcome FROM households
  UNION ALL SELECT 'programinstance', outcome FROM enrolments
  UNION ALL SELECT 'programstageinstance', outcome FROM events
  UNION ALL SELECT 'trackedentityattributevalue', h.outcome FROM trackedentityattributevalue a LEFT JOIN households h ON h.h = a.trackedentityinstanceid
  UNION ALL SELECT 'trackedentitydatavalue', e.outcome FROM trackedentitydatavalue d LEFT JOIN events e ON e.e = d.programstageinstanceid
  UNION ALL SELECT 'trackedentitydatavalueaudit', e.outcome FROM trackedentitydatavalueaudit d LEFT JOIN events e ON e.e = d.programstageinstanceid
)
SELECT table_name, coalesce(outcome, 'kept') AS outcome, count(*) AS rows FROM judged GROUP BY ALL
