WITH saved AS (
  SELECT DISTINCT i.trackedentityinstanceid AS h, date_trunc('quarter', d.lastupdated) AS quarter
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid = 2677 AND d.lastupdated IS NOT NULL AND CAST(trim(d.value) AS DECIMAL(28,6)) > 0
),
members AS (SELECT trackedentityinstanceid AS h, date_trunc('quarter', min(enrollmentdate)) AS cohort FROM programinstance GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS households FROM members GROUP BY cohort),
grid AS (
  SELECT cohort, households, unnest(range(0, date_diff('quarter', cohort, latest) + 1)) AS q
  FROM sizes, (SELECT max(quarter) AS latest FROM saved)
)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(g.q AS INTEGER) AS quarters_since, g.households,
       COUNT(s.h) AS savers, COUNT(s.h) / any_value(g.households) AS share
FROM grid g
LEFT JOIN (saved s JOIN members m ON m.h = s.h) ON m.cohort = g.cohort AND date_diff('quarter', g.cohort, s.quarter) = g.q
GROUP BY g.cohort, g.q, g.households
