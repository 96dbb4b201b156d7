WITH paths AS (
  SELECT s.organisationunitid, s.idlevel6,
         r.name AS region, z.name AS zone, w.name AS woreda, k.name AS kebele, v.name AS vesa
  FROM orgunitstructure s
  JOIN organisationunit r ON r.organisationunitid = s.idlevel2
  JOIN organisationunit z ON z.organisationunitid = s.idlevel3
  JOIN organisationunit w ON w.organisationunitid = s.idlevel4
  JOIN organisationunit k ON k.organisationunitid = s.idlevel5
  JOIN organisationunit v ON v.organisationunitid = s.idlevel6
),
dim AS (
  SELECT h.trackedentityinstanceid, p.region, p.zone, p.woreda, p.kebele, p.vesa, a.value AS psnp_number
  FROM trackedentityinstance h
  JOIN paths p ON p.idlevel6 = h.organisationunitid
  JOIN trackedentityattributevalue a
    ON a.trackedentityinstanceid = h.trackedentityinstanceid AND a.trackedentityattributeid = 3195
),
latest AS (SELECT programstageinstanceid, dataelementid,
       arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS value,
       arg_max(struct_pack(v := created), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS created,
       arg_max(struct_pack(v := lastupdated), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))).v AS lastupdated
FROM trackedentitydatavalue GROUP BY programstageinstanceid, dataelementid),
past AS (
  SELECT l.programstageinstanceid, l.dataelementid,
         CASE WHEN l.lastupdated > TIMESTAMP '2019-01-01' AND EXISTS (
                SELECT 1 FROM trackedentitydatavalueaudit a WHERE a.programstageinstanceid = l.programstageinstanceid
                AND a.dataelementid = l.dataelementid AND a.created > TIMESTAMP '2019-01-01' AND a.audittype <> 'CREATE')
              THEN (SELECT a.value FROM trackedentitydatavalueaudit a WHERE a.programstageinstanceid = l.programstageinstanceid
                    AND a.dataelementid = l.dataelementid AND a.created > TIMESTAMP '2019-01-01' AND a.audittype <> 'CREATE'
                    ORDER BY a.created, a.trackedentitydatavalueauditid LIMIT 1)
              ELSE l.value END AS value,
         CASE WHEN l.lastupdated > TIMESTAMP '2019-01-01'
              THEN coalesce((SELECT max(a.created) FROM trackedentitydatavalueaudit a WHERE a.programstageinstanceid = l.programstageinstanceid
                             AND a.dataelementid = l.dataelementid AND a.created <= TIMESTAMP '2019-01-01'), l.created)
              ELSE l.lastupdated END AS lastupdated
  FROM latest l WHERE l.created <= TIMESTAMP '2019-01-01' AND l.dataelementid = 2677
),
states AS (
  SELECT programstageinstanceid, value, lastupdated, true AS now FROM latest WHERE dataelementid = 2677
  UNION ALL SELECT programstageinstanceid, value, lastupdated, false FROM past
),
amounts AS (
  SELECT CAST(s.lastupdated AS DATE) AS report_date, m.region, m.zone, m.woreda, m.kebele, m.vesa, m.psnp_number,
         SUM(CAST(trim(s.value) AS DECIMAL(28,6))) FILTER (WHERE NOT s.now) AS amount_then,
         SUM(CAST(trim(s.value) AS DECIMAL(28,6))) FILTER (WHERE s.now) AS amount_now
  FROM states s
  JOIN programstageinstance e ON e.programstageinstanceid = s.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  JOIN dim m ON m.trackedentityinstanceid = i.trackedentityinstanceid
  WHERE year(s.lastupdated) = 2018 AND CAST(trim(s.value) AS DECIMAL(28,6)) > 0
  GROUP BY ALL
)
SELECT report_date, region, zone, woreda, kebele, vesa, psnp_number,
       CAST(amount_then AS DOUBLE) AS amount_then, CAST(amount_now AS DOUBLE) AS amount_now
FROM amounts WHERE amount_then IS DISTINCT FROM amount_now
