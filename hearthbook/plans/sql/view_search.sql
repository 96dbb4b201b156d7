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
  WHERE d.dataelementid IN (2677) AND d.lastupdated >= TIMESTAMP '2018-01-01' AND d.lastupdated < TIMESTAMP '2019-01-01'
),
report AS (
  SELECT f.report_date, m.region, m.zone, m.woreda, m.kebele, m.vesa, m.psnp_number,
         CAST(SUM(f.amount) AS DOUBLE) AS saving_amount
  FROM facts f JOIN dim m ON m.trackedentityinstanceid = f.trackedentityinstanceid
  WHERE f.amount > 0
  GROUP BY f.report_date, m.region, m.zone, m.woreda, m.kebele, m.vesa, m.psnp_number
)
SELECT report_date, region, zone, woreda, kebele, vesa, psnp_number, saving_amount FROM report WHERE (coalesce(strpos(lower(CAST(report_date AS VARCHAR)), '2018-03') > 0, false) OR coalesce(strpos(lower(region), '2018-03') > 0, false) OR coalesce(strpos(lower(zone), '2018-03') > 0, false) OR coalesce(strpos(lower(woreda), '2018-03') > 0, false) OR coalesce(strpos(lower(kebele), '2018-03') > 0, false) OR coalesce(strpos(lower(vesa), '2018-03') > 0, false) OR coalesce(strpos(lower(psnp_number), '2018-03') > 0, false) OR coalesce(strpos(lower(regexp_replace(regexp_replace(CAST(CAST(saving_amount AS DECIMAL(38,6)) AS VARCHAR), '0+$', ''), '\.$', '')), '2018-03') > 0, false)) AND (coalesce(strpos(lower(CAST(report_date AS VARCHAR)), '0') > 0, false) OR coalesce(strpos(lower(region), '0') > 0, false) OR coalesce(strpos(lower(zone), '0') > 0, false) OR coalesce(strpos(lower(woreda), '0') > 0, false) OR coalesce(strpos(lower(kebele), '0') > 0, false) OR coalesce(strpos(lower(vesa), '0') > 0, false) OR coalesce(strpos(lower(psnp_number), '0') > 0, false) OR coalesce(strpos(lower(regexp_replace(regexp_replace(CAST(CAST(saving_amount AS DECIMAL(38,6)) AS VARCHAR), '0+$', ''), '\.$', '')), '0') > 0, false))
