WITH RECURSIVE
numbers AS (
  SELECT DISTINCT trackedentityinstanceid AS h,
         nullif(regexp_replace(regexp_replace(upper(regexp_replace(value, '^\s+|\s+$', '', 'g')), '^(PSNP-\s*)+', ''), '^\s+|\s+$', '', 'g'), '') AS n
  FROM trackedentityattributevalue JOIN trackedentityinstance USING (trackedentityinstanceid)
  WHERE trackedentityattributeid = 3195
),
names AS (
  SELECT DISTINCT t.trackedentityinstanceid AS h, t.organisationunitid AS u,
         nullif(lower(regexp_replace(regexp_replace(a.value, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS n
  FROM trackedentityattributevalue a JOIN trackedentityinstance t ON t.trackedentityinstanceid = a.trackedentityinstanceid
  WHERE a.trackedentityattributeid = 3196
),
links AS (
  SELECT a.h AS x, b.h AS y FROM numbers a JOIN numbers b ON a.n = b.n AND a.h <> b.h
  UNION
  SELECT a.h, b.h FROM names a JOIN names b ON a.u = b.u AND a.h <> b.h AND levenshtein(a.n, b.n) <= 1
),
reached(h, r) AS (SELECT x, y FROM links UNION SELECT reached.h, links.y FROM reached JOIN links ON links.x = reached.r),
survivors AS (
  SELECT t.trackedentityinstanceid AS h, t.deleted, coalesce(min(r), t.trackedentityinstanceid) AS s
  FROM trackedentityinstance t LEFT JOIN reached ON reached.h = t.trackedentityinstanceid GROUP BY t.trackedentityinstanceid, t.deleted
),
known AS (
  SELECT s.s, a.trackedentityattributeid AS attribute, a.value
  FROM trackedentityattributevalue a JOIN survivors s ON s.h = a.trackedentityinstanceid
  WHERE regexp_replace(a.value, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY s.s, attribute ORDER BY a.lastupdated DESC NULLS LAST, a.created DESC NULLS LAST, a.value DESC) = 1
),
merged AS (SELECT s, count(*) AS members, bool_and(deleted) AS deleted FROM survivors GROUP BY s)
SELECT m.s AS trackedentityinstanceid, t.organisationunitid, m.members, m.deleted,
       (SELECT count(*) FROM programinstance i JOIN survivors x ON x.h = i.trackedentityinstanceid WHERE x.s = m.s) AS enrolments,
       p.value AS psnp_number, n.value AS head_name, z.value AS household_size
FROM merged m JOIN trackedentityinstance t ON t.trackedentityinstanceid = m.s
LEFT JOIN known p ON p.s = m.s AND p.attribute = 3195
LEFT JOIN known n ON n.s = m.s AND n.attribute = 3196
LEFT JOIN known z ON z.s = m.s AND z.attribute = 3197
