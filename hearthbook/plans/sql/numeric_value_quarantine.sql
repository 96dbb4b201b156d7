SELECT d.programstageinstanceid, d.dataelementid, d.value, d.storedby, d.created, d.lastupdated, 'not_a_number' AS reason
FROM trackedentitydatavalue d JOIN dataelement c ON c.dataelementid = d.dataelementid
WHERE c.valuetype IN ('NUMBER', 'INTEGER') AND d.value IS NOT NULL AND NOT regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
