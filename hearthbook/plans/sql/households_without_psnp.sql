SELECT h.trackedentityinstanceid, h.organisationunitid,
       CASE WHEN COUNT(a.trackedentityinstanceid) = 0 THEN 'missing' ELSE 'blank' END AS reason
FROM trackedentityinstance h
LEFT JOIN trackedentityattributevalue a ON a.trackedentityinstanceid = h.trackedentityinstanceid AND a.trackedentityattributeid = 3195
GROUP BY h.trackedentityinstanceid, h.organisationunitid
HAVING COUNT(*) FILTER (WHERE a.value IS NOT NULL AND trim(a.value, ' 	
') <> '') = 0
