SELECT programstageinstanceid, dataelementid, value, providedelsewhere, storedby, created, lastupdated FROM trackedentitydatavalue WHERE lastupdated >= TIMESTAMP '2018-01-01' AND lastupdated < TIMESTAMP '2018-04-01'
