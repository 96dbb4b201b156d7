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
),
direct AS (SELECT organisationunitid, COUNT(*) AS n FROM trackedentityinstance GROUP BY ALL),
spread AS (
  SELECT a.anc AS organisationunitid, SUM(d.n) AS total
  FROM rebuilt r JOIN direct d USING (organisationunitid), unnest(r.path) a(anc)
  GROUP BY ALL
)
SELECT r.organisationunitid, u.hierarchylevel, coalesce(d.n, 0) AS households_direct, coalesce(s.total, 0) AS households_total
FROM rebuilt r JOIN organisationunit u USING (organisationunitid)
LEFT JOIN direct d USING (organisationunitid) LEFT JOIN spread s USING (organisationunitid)
