WITH facts AS (
  SELECT i.trackedentityinstanceid AS h, d.dataelementid AS e, CAST(d.lastupdated AS DATE) AS day, CAST(trim(d.value) AS DECIMAL(28,6)) AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  WHERE d.dataelementid IN (2677, 2673) AND d.lastupdated IS NOT NULL AND CAST(trim(d.value) AS DECIMAL(28,6)) > 0
),
savings AS (SELECT h, day, sum(amount) AS amount FROM facts WHERE e = 2677 GROUP BY ALL),
loans AS (SELECT h, min(day) AS loan FROM facts WHERE e = 2673 GROUP BY h),
borrowers AS (
  SELECT l.h, t.organisationunitid AS u, l.loan, sum(s.amount) AS before,
         coalesce((SELECT sum(amount) FROM savings a WHERE a.h = l.h AND a.day BETWEEN l.loan + 1 AND l.loan + 180), 0) AS after
  FROM loans l JOIN trackedentityinstance t ON t.trackedentityinstanceid = l.h
  JOIN savings s ON s.h = l.h AND s.day BETWEEN l.loan - 180 AND l.loan - 1
  GROUP BY ALL
),
offers AS (
  SELECT b.h, b.before, b.loan, s.h AS m, sum(s.amount) AS match_before
  FROM borrowers b JOIN trackedentityinstance t ON t.organisationunitid = b.u
  JOIN savings s ON s.h = t.trackedentityinstanceid AND s.day BETWEEN b.loan - 180 AND b.loan - 1
  LEFT JOIN loans l ON l.h = s.h
  WHERE coalesce(l.loan > b.loan + 180, true)
  GROUP BY ALL
),
matches AS (
  SELECT h, m, match_before,
         coalesce((SELECT sum(amount) FROM savings a WHERE a.h = m AND a.day BETWEEN loan + 1 AND loan + 180), 0) AS match_after
  FROM (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY h ORDER BY abs(match_before - before), m) = 1)
)
SELECT b.h AS trackedentityinstanceid, b.loan AS loan_date, CAST(b.before AS DOUBLE) AS saved_before, CAST(b.after AS DOUBLE) AS saved_after,
       m.m AS match_id, CAST(m.match_before AS DOUBLE) AS match_before, CAST(m.match_after AS DOUBLE) AS match_after,
       CAST((b.after - b.before) - (m.match_after - m.match_before) AS DOUBLE) AS effect
FROM borrowers b LEFT JOIN matches m ON m.h = b.h
