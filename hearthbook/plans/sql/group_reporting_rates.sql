WITH RECURSIVE walk(organisationunitid, path) AS (
  SELECT organisationunitid, [organisationunitid] FROM organisationunit WHERE parentid IS NULL
  UNION ALL
  SELECT u.organisationunitid, list_append(w.path, u.organisationunitid)
  FROM organisationunit u JOIN walk w ON u.parentid = w.organisationunitid
  WHERE length(w.path) < 64
),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2016-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) t(m)),
expected AS (
  SELECT w.organisationunitid AS vesa, w.path[4] AS woreda, m.month
  FROM walk w JOIN organisationunit u ON u.organisationunitid = w.organisationunitid
  JOIN months m ON u.openingdate < m.month + INTERVAL 1 MONTH AND coalesce(u.closeddate >= greatest(m.month, u.openingdate), true)
  WHERE length(w.path) = 6
),
met AS (
  SELECT w.path[6] AS vesa, CAST(date_trunc('month', e.executiondate) AS DATE) AS month,
         bool_or(e.created < date_trunc('month', e.executiondate) + INTERVAL 1 MONTH + INTERVAL 15 DAY) AS in_time
  FROM programstageinstance e JOIN walk w ON w.organisationunitid = e.organisationunitid
  WHERE length(w.path) >= 6 GROUP BY 1, 2
)
SELECT x.woreda AS organisationunitid, u.name AS woreda, x.month, count(*) AS expected, count(met.vesa) AS reported,
       count(*) FILTER (WHERE met.in_time) AS in_time, count(met.vesa) / count(*) AS rate
FROM expected x LEFT JOIN met ON met.vesa = x.vesa AND met.month = x.month JOIN organisationunit u ON u.organisationunitid = x.woreda
GROUP BY x.woreda, u.name, x.month
