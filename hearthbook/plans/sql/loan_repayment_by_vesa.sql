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
  SELECT i.trackedentityinstanceid, d.dataelementid, CAST(year(d.lastupdated) AS INTEGER) AS year,
         CASE WHEN d.dataelementid = 2673 THEN CAST(trim(d.value) AS DECIMAL(28,6))
              WHEN regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(d.value) AS DECIMAL(28,6)) END AS amount,
         d.dataelementid = 2674 AND d.value IS NOT NULL AND NOT regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS bad
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2673, 2674) AND d.lastupdated IS NOT NULL
),
detail AS (
  SELECT v.*, m.region, m.zone, m.woreda, m.kebele, m.vesa
  FROM vals v JOIN dim m ON m.trackedentityinstanceid = v.trackedentityinstanceid
)
SELECT year, region, zone, woreda, kebele, vesa,
       CAST(SUM(amount) FILTER (WHERE dataelementid = 2673 AND amount > 0) AS DOUBLE) AS borrowed,
       CAST(SUM(amount) FILTER (WHERE dataelementid = 2674 AND amount > 0) AS DOUBLE) AS repaid,
       CAST(SUM(amount) FILTER (WHERE dataelementid = 2674 AND amount > 0)
            / SUM(amount) FILTER (WHERE dataelementid = 2673 AND amount > 0) AS DOUBLE) AS repayment_ratio,
       COUNT(DISTINCT trackedentityinstanceid) FILTER (WHERE dataelementid = 2673 AND amount > 0) AS borrowers,
       COUNT(*) FILTER (WHERE bad) AS bad_repayments
FROM detail GROUP BY year, region, zone, woreda, kebele, vesa
