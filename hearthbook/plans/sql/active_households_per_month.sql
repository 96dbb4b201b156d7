WITH
paths AS (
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
facts AS (
  SELECT d.programstageinstanceid, e.programinstanceid, i.trackedentityinstanceid,
         CAST(d.lastupdated AS DATE) AS report_date, d.lastupdated,
         CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2677) AND d.lastupdated IS NOT NULL
)
SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS month, m.region, COUNT(DISTINCT f.trackedentityinstanceid) AS active_households
FROM facts f JOIN dim m ON m.trackedentityinstanceid = f.trackedentityinstanceid
WHERE f.amount > 0 GROUP BY ALL
