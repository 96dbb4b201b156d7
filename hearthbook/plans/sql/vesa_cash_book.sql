WITH money AS (
  SELECT i.trackedentityinstanceid AS h, t.organisationunitid, d.dataelementid AS e, CAST(d.lastupdated AS DATE) AS day,
         CASE WHEN d.dataelementid IN (2677, 2673) THEN CAST(trim(d.value) AS DECIMAL(28,6))
              WHEN regexp_full_match(d.value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(d.value) AS DECIMAL(28,6)) END AS amount
  FROM trackedentitydatavalue d
  JOIN programstageinstance e ON e.programstageinstanceid = d.programstageinstanceid
  JOIN programinstance i ON i.programinstanceid = e.programinstanceid
  JOIN trackedentityinstance t ON t.trackedentityinstanceid = i.trackedentityinstanceid
  WHERE d.dataelementid IN (2677, 2674, 2680, 2673) AND d.lastupdated IS NOT NULL
),
months AS (
  SELECT organisationunitid, CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(SUM(amount) FILTER (WHERE e = 2677), 0) AS savings, coalesce(SUM(amount) FILTER (WHERE e = 2674), 0) AS repayments,
         coalesce(SUM(amount) FILTER (WHERE e = 2680), 0) AS fines, coalesce(SUM(amount) FILTER (WHERE e = 2673), 0) AS loans
  FROM money WHERE amount > 0 GROUP BY ALL
),
book AS (SELECT *, SUM(savings + repayments + fines - loans) OVER (PARTITION BY organisationunitid ORDER BY month) AS closing FROM months)
SELECT organisationunitid, month, CAST(coalesce(lag(closing) OVER (PARTITION BY organisationunitid ORDER BY month), 0) AS DOUBLE) AS opening,
       CAST(savings AS DOUBLE) AS savings, CAST(repayments AS DOUBLE) AS repayments, CAST(fines AS DOUBLE) AS fines,
       CAST(loans AS DOUBLE) AS loans, CAST(closing AS DOUBLE) AS closing
FROM book
