SELECT programstageinstanceid, dataelementid,
       arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS value,
       arg_max(struct_pack(v := created), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS created,
       arg_max(struct_pack(v := lastupdated), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS lastupdated
FROM trackedentitydatavalue GROUP BY programstageinstanceid, dataelementid
