WITH wide AS (
  SELECT programstageinstanceid,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2677)).v AS saving,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2673)).v AS loan,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2674)).v AS repaid,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2680)).v AS fine,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2681)).v AS attended,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2682)).v AS notes,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2683)).v AS purpose,
  (arg_max(struct_pack(v := value), (lastupdated IS NOT NULL, coalesce(lastupdated, TIMESTAMP '0001-01-01'), created, value IS NOT NULL, coalesce(value, ''))) FILTER (WHERE dataelementid = 2684)).v AS meeting_date
  FROM trackedentitydatavalue GROUP BY programstageinstanceid
)
SELECT e.programstageinstanceid, e.programinstanceid, e.executiondate,
       w.saving, w.loan, w.repaid, w.fine, w.attended, w.notes, w.purpose, w.meeting_date
FROM programstageinstance e LEFT JOIN wide w ON w.programstageinstanceid = e.programstageinstanceid
