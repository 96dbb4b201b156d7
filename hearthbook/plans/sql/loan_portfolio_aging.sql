WITH money AS (
  SELECT i.trackedentityinstanceid AS h, t.organisationunitid, d.dataelementid AS e, CAST(d.lastupdated AS DATE) AS day,
         CASE WHEN d.dataelementid IN (2677, 2673) THEN CAST(trim(d.value) AS DECIMAL(28,6))
              WHEN regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(d.value) AS DECIMAL(28,6)) END AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  JOIN trackedentityinstance t ON t.trackedentityinstanceid = i.trackedentityinstanceid
  WHERE d.dataelementid IN (2673, 2674) AND d.lastupdated IS NOT NULL
),
loans AS (
  SELECT h, organisationunitid, day, amount,
         SUM(amount) OVER (PARTITION BY h ORDER BY day, amount ROWS UNBOUNDED PRECEDING) AS lent,
         coalesce((SELECT SUM(r.amount) FROM money r WHERE r.h = m.h AND r.e = 2674 AND r.amount > 0 AND r.day <= DATE '2021-12-31'), 0) AS repaid
  FROM money m WHERE e = 2673 AND amount > 0 AND day <= DATE '2021-12-31'
),
open AS (SELECT *, greatest(0, least(amount, lent - repaid)) AS left_open, DATE '2021-12-31' - day AS age FROM loans)
SELECT organisationunitid, COUNT(DISTINCT h) FILTER (WHERE left_open > 0) AS borrowers, CAST(SUM(left_open) AS DOUBLE) AS outstanding,
       CAST(coalesce(SUM(left_open) FILTER (WHERE age > 30), 0) AS DOUBLE) AS over_30,
       CAST(coalesce(SUM(left_open) FILTER (WHERE age > 90), 0) AS DOUBLE) AS over_90,
       CAST(coalesce(SUM(left_open) FILTER (WHERE age > 180), 0) AS DOUBLE) AS over_180
FROM open GROUP BY organisationunitid
