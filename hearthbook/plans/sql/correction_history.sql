SELECT programstageinstanceid, dataelementid, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE audittype = 'UPDATE') AS updates, bool_or(audittype = 'DELETE') AS deleted,
       MIN(created) AS first_change, MAX(created) AS last_change
FROM trackedentitydatavalueaudit GROUP BY programstageinstanceid, dataelementid
