SELECT DISTINCT d.programstageinstanceid, d.dataelementid, d.value, d.providedelsewhere, d.storedby, d.created, d.lastupdated,
       CASE WHEN c.dataelementid IS NULL THEN 'unknown_element'
            WHEN d.value IS NOT NULL AND NOT CASE c.valuetype
              WHEN 'NUMBER' THEN regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              WHEN 'INTEGER' THEN regexp_full_match(d.value, '\s*[+-]?[0-9]+\s*')
              WHEN 'BOOLEAN' THEN regexp_full_match(d.value, '(?i)\s*(true|false)\s*')
              WHEN 'DATE' THEN regexp_full_match(d.value, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*') AND TRY_CAST(trim(d.value) AS DATE) IS NOT NULL
              ELSE true END THEN 'bad_value' END AS reason
FROM trackedentitydatavalue d LEFT JOIN dataelement c ON c.dataelementid = d.dataelementid
