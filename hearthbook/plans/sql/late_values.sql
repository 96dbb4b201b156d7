SELECT d.programstageinstanceid, d.dataelementid, e.executiondate, d.created,
       CAST(floor(date_diff('microsecond', e.executiondate, d.created) / 86400000000) AS INTEGER) AS lag_days
FROM trackedentitydatavalue d JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
WHERE e.executiondate IS NOT NULL AND d.created - e.executiondate > INTERVAL 30 DAY
