SELECT psnp_clean, COUNT(DISTINCT trackedentityinstanceid) AS households, COUNT(DISTINCT value) AS raw_forms
FROM (SELECT trackedentityinstanceid, value, nullif(regexp_replace(regexp_replace(upper(regexp_replace(value, '^\s+|\s+$', '', 'g')), '^(PSNP-\s*)+', ''), '^\s+|\s+$', '', 'g'), '') AS psnp_clean FROM trackedentityattributevalue WHERE trackedentityattributeid = 3195)
WHERE psnp_clean IS NOT NULL GROUP BY psnp_clean HAVING COUNT(DISTINCT trackedentityinstanceid) >= 2
