SELECT DISTINCT trackedentityinstanceid, value AS psnp_raw, nullif(regexp_replace(regexp_replace(upper(regexp_replace(value, '^\s+|\s+$', '', 'g')), '^(PSNP-\s*)+', ''), '^\s+|\s+$', '', 'g'), '') AS psnp_clean
FROM trackedentityattributevalue WHERE trackedentityattributeid = 3195
