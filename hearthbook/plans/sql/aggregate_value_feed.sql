WITH RECURSIVE walk(organisationunitid, path) AS (
  SELECT organisationunitid, [organisationunitid] FROM organisationunit WHERE parentid IS NULL
  UNION ALL
  SELECT u.organisationunitid, list_append(w.path, u.organisationunitid)
  FROM organisationunit u JOIN walk w ON u.parentid = w.organisationunitid
  WHERE length(w.path) < 64
),
above AS (SELECT organisationunitid AS unit, unnest(path) AS place FROM walk),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2016-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) t(m)),
money AS (
  SELECT i.trackedentityinstanceid AS h, t.organisationunitid, d.dataelementid AS e, CAST(d.lastupdated AS DATE) AS day,
         CASE WHEN d.dataelementid IN (2677, 2673) THEN CAST(trim(d.value) AS DECIMAL(28,6))
              WHEN regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(d.value) AS DECIMAL(28,6)) END AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  JOIN trackedentityinstance t ON t.trackedentityinstanceid = i.trackedentityinstanceid
  WHERE d.dataelementid IN (2677, 2674, 2680, 2673) AND d.lastupdated IS NOT NULL
),
changes AS (
  SELECT organisationunitid AS unit, CAST(date_trunc('month', day) AS DATE) AS month,
         SUM(CASE WHEN e = 2673 THEN -amount ELSE amount END) AS change
  FROM money WHERE amount > 0 GROUP BY ALL
),
present AS (
  SELECT DISTINCT h.trackedentityinstanceid, h.organisationunitid AS unit, CAST(date_trunc('month', e.executiondate) AS DATE) AS month
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  JOIN trackedentityinstance h ON h.trackedentityinstanceid = i.trackedentityinstanceid
  WHERE d.dataelementid = 2681 AND lower(regexp_replace(d.value, '^\s+|\s+$', '', 'g')) = 'true'
)
SELECT CAST(2600 AS BIGINT) AS dataelementid, a.place AS organisationunitid, m.month, CAST(SUM(c.change) AS DOUBLE) AS value
FROM changes c JOIN above a ON a.unit = c.unit JOIN months m ON m.month >= c.month GROUP BY a.place, m.month
UNION ALL
SELECT 2601, a.place, m.month, CAST(COUNT(*) AS DOUBLE)
FROM present p JOIN above a ON a.unit = p.unit JOIN months m ON m.month = p.month GROUP BY a.place, m.month
