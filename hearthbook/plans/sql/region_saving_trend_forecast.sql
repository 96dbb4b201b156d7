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
),
monthly AS (
  SELECT m.region, CAST(date_trunc('month', f.report_date) AS DATE) AS month, CAST(SUM(f.amount) AS DOUBLE) AS y
  FROM facts f JOIN dim m ON m.trackedentityinstanceid = f.trackedentityinstanceid
  WHERE f.amount > 0 AND f.report_date < DATE '2022-01-01' GROUP BY ALL
),
firsts AS (SELECT region, MIN(month) AS first_month FROM monthly GROUP BY region),
dense AS (
  SELECT f.region, f.first_month, CAST(g.month AS DATE) AS month
  FROM firsts f, LATERAL generate_series(f.first_month, DATE '2021-12-01', INTERVAL 1 MONTH) g(month)
),
series AS (
  SELECT d.region, CAST(date_diff('month', d.first_month, d.month) AS DOUBLE) AS t, coalesce(m.y, 0.0) AS y
  FROM dense d LEFT JOIN monthly m ON m.region = d.region AND m.month = d.month
),
fit AS (
  SELECT region, COUNT(*) AS n, SUM(t) AS st, SUM(y) AS sy, SUM(t * t) AS stt, SUM(t * y) AS sty, MAX(t) AS t_last
  FROM series GROUP BY region HAVING COUNT(*) >= 2
),
coef AS (SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS slope FROM fit)
SELECT region, CAST(DATE '2021-12-01' + k * INTERVAL 1 MONTH AS DATE) AS month,
       (sy - slope * st) / n + slope * (t_last + k) AS forecast, slope
FROM coef, range(1, 4) r(k)
