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
)
SELECT h.trackedentityinstanceid, h.organisationunitid,
       CASE WHEN s.other_level THEN 'wrong_level' WHEN s.organisationunitid IS NULL THEN 'unknown_unit' ELSE 'incomplete_path' END AS reason
FROM trackedentityinstance h
LEFT JOIN (SELECT organisationunitid, bool_or(level <> 6) AS other_level FROM orgunitstructure GROUP BY ALL) s ON s.organisationunitid = h.organisationunitid
WHERE h.organisationunitid NOT IN (SELECT idlevel6 FROM paths)
