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
reached(h, r) AS (SELECT x, y FROM links UNION SELECT reached.h, links.y FROM reached JOIN links ON links.x = reached.r)
SELECT h AS trackedentityinstanceid, min(r) AS identity_id, count(DISTINCT r) AS members FROM reached GROUP BY h
