SELECT trackedentityinstanceid, value AS psnp_number FROM trackedentityattributevalue WHERE trackedentityattributeid = 3195
