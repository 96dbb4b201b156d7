SELECT programstageinstanceid, dataelementid, value, providedelsewhere, storedby, created, lastupdated FROM trackedentitydatavalue WHERE dataelementid = 2677
