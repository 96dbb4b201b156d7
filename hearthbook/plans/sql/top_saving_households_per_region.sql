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
facts AS (
  SELECT d.programstageinstanceid, e.programinstanceid, i.trackedentityinstanceid,
         CAST(d.lastupdated AS DATE) AS report_date, d.lastupdated,
         CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2677) AND d.lastupdated >= TIMESTAMP '2018-01-01' AND d.lastupdated < TIMESTAMP '2019-01-01'
),
totals AS (SELECT trackedentityinstanceid, SUM(amount) AS amount FROM facts WHERE amount > 0 GROUP BY ALL),
dim AS (
  SELECT h.trackedentityinstanceid, p.region, a.value AS psnp_number
  FROM trackedentityinstance h
  JOIN paths p ON p.idlevel6 = h.organisationunitid
  JOIN trackedentityattributevalue a
    ON a.trackedentityinstanceid = h.trackedentityinstanceid AND a.trackedentityattributeid = 3195
),
placed AS (
  SELECT d.region, t.trackedentityinstanceid, MIN(d.psnp_number) AS psnp_number, SUM(t.amount) AS amount
  FROM totals t JOIN dim d USING (trackedentityinstanceid) GROUP BY ALL
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY amount DESC, trackedentityinstanceid) AS rank FROM placed
)
SELECT region, rank, trackedentityinstanceid, psnp_number, CAST(amount AS DOUBLE) AS saving_amount FROM ranked WHERE rank <= 10
