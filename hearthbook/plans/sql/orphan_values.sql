WITH pairs AS (
  SELECT programstageinstanceid, dataelementid, COUNT(*) AS rows FROM trackedentitydatavalue GROUP BY ALL
)
SELECT * FROM (
  SELECT p.programstageinstanceid, p.dataelementid,
         CASE WHEN e.programstageinstanceid IS NULL THEN 'no_event'
              WHEN i.programinstanceid IS NULL THEN 'no_enrolment'
              WHEN h.trackedentityinstanceid IS NULL THEN 'no_household' END AS reason,
         p.rows
  FROM pairs p
  LEFT JOIN programstageinstance e ON e.programstageinstanceid = p.programstageinstanceid
  LEFT JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  LEFT JOIN trackedentityinstance h ON h.trackedentityinstanceid = i.trackedentityinstanceid
) WHERE reason IS NOT NULL
