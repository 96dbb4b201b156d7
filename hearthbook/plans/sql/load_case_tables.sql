SELECT 'organisationunit' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(organisationunitid) AS null_ids, COUNT(*) - COUNT(DISTINCT organisationunitid) AS repeated_first_ids FROM organisationunit
UNION ALL
SELECT 'orgunitstructure' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(organisationunitid) AS null_ids, COUNT(*) - COUNT(DISTINCT organisationunitid) AS repeated_first_ids FROM orgunitstructure
UNION ALL
SELECT 'dataelement' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(dataelementid) AS null_ids, COUNT(*) - COUNT(DISTINCT dataelementid) AS repeated_first_ids FROM dataelement
UNION ALL
SELECT 'trackedentityattribute' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(trackedentityattributeid) AS null_ids, COUNT(*) - COUNT(DISTINCT trackedentityattributeid) AS repeated_first_ids FROM trackedentityattribute
UNION ALL
SELECT 'trackedentityinstance' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(trackedentityinstanceid) AS null_ids, COUNT(*) - COUNT(DISTINCT trackedentityinstanceid) AS repeated_first_ids FROM trackedentityinstance
UNION ALL
SELECT 'trackedentityattributevalue' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(trackedentityinstanceid) AS null_ids, COUNT(*) - COUNT(DISTINCT trackedentityinstanceid) AS repeated_first_ids FROM trackedentityattributevalue
UNION ALL
SELECT 'programinstance' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(programinstanceid) AS null_ids, COUNT(*) - COUNT(DISTINCT programinstanceid) AS repeated_first_ids FROM programinstance
UNION ALL
SELECT 'programstageinstance' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(programstageinstanceid) AS null_ids, COUNT(*) - COUNT(DISTINCT programstageinstanceid) AS repeated_first_ids FROM programstageinstance
UNION ALL
SELECT 'trackedentitydatavalue' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(programstageinstanceid) AS null_ids, COUNT(*) - COUNT(DISTINCT programstageinstanceid) AS repeated_first_ids FROM trackedentitydatavalue
UNION ALL
SELECT 'trackedentitydatavalueaudit' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(trackedentitydatavalueauditid) AS null_ids, COUNT(*) - COUNT(DISTINCT trackedentitydatavalueauditid) AS repeated_first_ids FROM trackedentitydatavalueaudit
