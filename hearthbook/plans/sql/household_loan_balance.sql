WITH rows AS (
  SELECT i.trackedentityinstanceid, d.dataelementid, d.value,
         TRY_CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2673, 2674) AND d.lastupdated IS NOT NULL AND CAST(d.lastupdated AS DATE) <= DATE '2021-12-31'
)
SELECT trackedentityinstanceid,
       CAST(coalesce(SUM(amount) FILTER (WHERE dataelementid = 2673 AND amount > 0), 0) AS DOUBLE) AS borrowed,
       CAST(coalesce(SUM(amount) FILTER (WHERE dataelementid = 2674 AND amount > 0), 0) AS DOUBLE) AS repaid,
       CAST(coalesce(SUM(amount) FILTER (WHERE dataelementid = 2673 AND amount > 0), 0)
            - coalesce(SUM(amount) FILTER (WHERE dataelementid = 2674 AND amount > 0), 0) AS DOUBLE) AS balance,
       COUNT(*) FILTER (WHERE dataelementid = 2674 AND value IS NOT NULL
                        AND NOT regexp_full_match(value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) AS bad_repayments
FROM rows GROUP BY trackedentityinstanceid
