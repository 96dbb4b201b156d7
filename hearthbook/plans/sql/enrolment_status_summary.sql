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
regions AS (
  SELECT h.trackedentityinstanceid, MIN(p.region) AS region FROM trackedentityinstance h
  JOIN paths p ON p.idlevel6 = h.organisationunitid GROUP BY ALL
)
SELECT r.region, i.programid, i.status, COUNT(*) AS enrolments, COUNT(DISTINCT i.trackedentityinstanceid) AS households
FROM programinstance i LEFT JOIN regions r ON r.trackedentityinstanceid = i.trackedentityinstanceid
GROUP BY ALL
