-- PSI over raw category frequencies of the text category columns.
WITH b AS (SELECT 'gender' AS feature, gender AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'Partner' AS feature, Partner AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'Dependents' AS feature, Dependents AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'PhoneService' AS feature, PhoneService AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'MultipleLines' AS feature, MultipleLines AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'InternetService' AS feature, InternetService AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'OnlineSecurity' AS feature, OnlineSecurity AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'OnlineBackup' AS feature, OnlineBackup AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'DeviceProtection' AS feature, DeviceProtection AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'TechSupport' AS feature, TechSupport AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'StreamingTV' AS feature, StreamingTV AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'StreamingMovies' AS feature, StreamingMovies AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'Contract' AS feature, Contract AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'PaperlessBilling' AS feature, PaperlessBilling AS value, 0 AS side FROM subscriber_history
  UNION ALL SELECT 'PaymentMethod' AS feature, PaymentMethod AS value, 0 AS side FROM subscriber_history),
c AS (SELECT 'gender' AS feature, gender AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'Partner' AS feature, Partner AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'Dependents' AS feature, Dependents AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'PhoneService' AS feature, PhoneService AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'MultipleLines' AS feature, MultipleLines AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'InternetService' AS feature, InternetService AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'OnlineSecurity' AS feature, OnlineSecurity AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'OnlineBackup' AS feature, OnlineBackup AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'DeviceProtection' AS feature, DeviceProtection AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'TechSupport' AS feature, TechSupport AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'StreamingTV' AS feature, StreamingTV AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'StreamingMovies' AS feature, StreamingMovies AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'Contract' AS feature, Contract AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'PaperlessBilling' AS feature, PaperlessBilling AS value, 1 AS side FROM subscriber_batch
  UNION ALL SELECT 'PaymentMethod' AS feature, PaymentMethod AS value, 1 AS side FROM subscriber_batch),
counts AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc
           FROM (SELECT * FROM b UNION ALL SELECT * FROM c) GROUP BY feature, value),
shares AS (SELECT *, nb / CAST(sum(nb) OVER (PARTITION BY feature) AS DOUBLE) AS a,
                  nc / CAST(sum(nc) OVER (PARTITION BY feature) AS DOUBLE) AS bb FROM counts),
sm AS (SELECT *, (a + 1e-6) / sum(a + 1e-6) OVER (PARTITION BY feature) AS p,
                 (bb + 1e-6) / sum(bb + 1e-6) OVER (PARTITION BY feature) AS q FROM shares),
agg AS (SELECT feature, sum((p - q) * ln(p / q)) AS s, sum(nb) AS tb, sum(nc) AS tc, count(*) AS k FROM sm GROUP BY feature)
SELECT feature, CASE WHEN tb > 0 AND tc > 0 THEN s END AS psi,
       coalesce(CASE WHEN tb > 0 AND tc > 0 THEN s END > CAST(0.1 AS DOUBLE), false) AS drifted,
       CAST(k AS INTEGER) AS n_categories FROM agg
