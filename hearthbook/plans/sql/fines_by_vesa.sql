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
vals AS (
  SELECT i.trackedentityinstanceid, CAST(date_trunc('month', d.lastupdated) AS DATE) AS month,
         CASE WHEN regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(d.value) AS DECIMAL(28,6)) END AS amount,
         d.value IS NOT NULL AND NOT regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS unreadable
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid = 2680 AND d.lastupdated IS NOT NULL
)
SELECT v.month, m.region, m.zone, m.woreda, m.kebele, m.vesa,
       CAST(SUM(v.amount) FILTER (WHERE v.amount > 0) AS DOUBLE) AS fine_amount,
       COUNT(*) FILTER (WHERE v.amount > 0) AS fines,
       COUNT(*) FILTER (WHERE v.unreadable) AS unreadable
FROM vals v JOIN dim m ON m.trackedentityinstanceid = v.trackedentityinstanceid
GROUP BY v.month, m.region, m.zone, m.woreda, m.kebele, m.vesa
