SELECT d.dataelementid, c.name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE d.value IS NULL) AS null_values,
       COUNT(DISTINCT d.programstageinstanceid) AS events,
       CASE WHEN any_value(c.valuetype) IN ('NUMBER', 'INTEGER')
            THEN COUNT(*) FILTER (WHERE d.value IS NOT NULL AND NOT regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) END AS not_numeric,
       MIN(d.lastupdated) AS first_update, MAX(d.lastupdated) AS last_update
FROM trackedentitydatavalue d LEFT JOIN dataelement c ON c.dataelementid = d.dataelementid
GROUP BY d.dataelementid, c.name
