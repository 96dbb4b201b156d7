WITH latest AS (SELECT programstageinstanceid, dataelementid,
       arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS value,
       arg_max(struct_pack(v := created), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS created,
       arg_max(struct_pack(v := lastupdated), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS lastupdated
FROM trackedentitydatavalue GROUP BY programstageinstanceid, dataelementid),
changes AS (
  SELECT *, row_number() OVER (PARTITION BY programstageinstanceid, dataelementid ORDER BY created, trackedentitydatavalueauditid) AS n
  FROM trackedentitydatavalueaudit WHERE audittype IS DISTINCT FROM 'CREATE'
),
versions AS (
  SELECT c.programstageinstanceid, c.dataelementid, c.value,
         CASE WHEN c.n > 1 THEN p.created WHEN l.created <= c.created THEN l.created END AS valid_from,
         c.created AS valid_to, c.modifiedby AS ended_by
  FROM changes c
  LEFT JOIN changes p ON p.programstageinstanceid = c.programstageinstanceid AND p.dataelementid = c.dataelementid AND p.n = c.n - 1
  LEFT JOIN latest l ON l.programstageinstanceid = c.programstageinstanceid AND l.dataelementid = c.dataelementid
  UNION ALL
  SELECT l.programstageinstanceid, l.dataelementid, l.value, greatest(l.created, max(c.created)), NULL, NULL
  FROM latest l LEFT JOIN changes c ON c.programstageinstanceid = l.programstageinstanceid AND c.dataelementid = l.dataelementid
  GROUP BY l.programstageinstanceid, l.dataelementid, l.value, l.created
)
SELECT * FROM versions WHERE coalesce(valid_from <> valid_to, true)
