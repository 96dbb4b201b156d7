WITH RECURSIVE walk(organisationunitid, path) AS (
  SELECT organisationunitid, [organisationunitid] FROM organisationunit WHERE parentid IS NULL
  UNION ALL
  SELECT u.organisationunitid, list_append(w.path, u.organisationunitid)
  FROM organisationunit u JOIN walk w ON u.parentid = w.organisationunitid
  WHERE length(w.path) < 64
),
rebuilt AS (
  SELECT organisationunitid, CAST(length(path) AS INTEGER) AS level,
         path[1] AS idlevel1, path[2] AS idlevel2, path[3] AS idlevel3, path[4] AS idlevel4,
         path[5] AS idlevel5, path[6] AS idlevel6, path[7] AS idlevel7, path
  FROM walk
)
SELECT coalesce(r.organisationunitid, s.organisationunitid) AS organisationunitid,
       CASE WHEN s.organisationunitid IS NULL THEN 'missing' WHEN r.organisationunitid IS NULL THEN 'extra' ELSE 'different' END AS issue
FROM rebuilt r FULL OUTER JOIN orgunitstructure s ON s.organisationunitid = r.organisationunitid
WHERE r.organisationunitid IS NULL OR s.organisationunitid IS NULL
   OR r.level IS DISTINCT FROM s.level OR r.idlevel1 IS DISTINCT FROM s.idlevel1 OR r.idlevel2 IS DISTINCT FROM s.idlevel2
   OR r.idlevel3 IS DISTINCT FROM s.idlevel3 OR r.idlevel4 IS DISTINCT FROM s.idlevel4 OR r.idlevel5 IS DISTINCT FROM s.idlevel5
   OR r.idlevel6 IS DISTINCT FROM s.idlevel6 OR r.idlevel7 IS DISTINCT FROM s.idlevel7
