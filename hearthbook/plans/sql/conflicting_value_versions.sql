SELECT programstageinstanceid, dataelementid, COUNT(DISTINCT (value, lastupdated)) AS versions,
       arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS latest_value,
       arg_max(struct_pack(v := lastupdated), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS latest_lastupdated
FROM trackedentitydatavalue GROUP BY programstageinstanceid, dataelementid
HAVING COUNT(DISTINCT (value, lastupdated)) >= 2
