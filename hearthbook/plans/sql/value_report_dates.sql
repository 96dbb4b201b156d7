SELECT programstageinstanceid, dataelementid, lastupdated, CAST(lastupdated AS DATE) AS report_date FROM trackedentitydatavalue
