-- Missing, NaN and blank values per raw column.
WITH t AS (SELECT 'customerID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customerID IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(customerID, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(gender, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'SeniorCitizen' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SeniorCitizen IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'Partner' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Partner IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(Partner, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'Dependents' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Dependents IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(Dependents, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'tenure' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tenure IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'PhoneService' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PhoneService IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(PhoneService, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'MultipleLines' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MultipleLines IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(MultipleLines, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'InternetService' AS column_name, count(*) AS rows, count(*) FILTER (WHERE InternetService IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(InternetService, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'OnlineSecurity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OnlineSecurity IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(OnlineSecurity, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'OnlineBackup' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OnlineBackup IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(OnlineBackup, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'DeviceProtection' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DeviceProtection IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(DeviceProtection, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'TechSupport' AS column_name, count(*) AS rows, count(*) FILTER (WHERE TechSupport IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(TechSupport, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'StreamingTV' AS column_name, count(*) AS rows, count(*) FILTER (WHERE StreamingTV IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(StreamingTV, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'StreamingMovies' AS column_name, count(*) AS rows, count(*) FILTER (WHERE StreamingMovies IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(StreamingMovies, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'Contract' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Contract IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(Contract, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'PaperlessBilling' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PaperlessBilling IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(PaperlessBilling, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'PaymentMethod' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PaymentMethod IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(PaymentMethod, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'MonthlyCharges' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MonthlyCharges IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(MonthlyCharges)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'TotalCharges' AS column_name, count(*) AS rows, count(*) FILTER (WHERE TotalCharges IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(TotalCharges, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'Churn' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Churn IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_matches(Churn, '^\s*$')) AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'batch_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE batch_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM subscriber_history
  UNION ALL SELECT 'recorded_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE recorded_at IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM subscriber_history)
SELECT column_name, rows, n_null, n_nan, n_blank, rows - n_null - n_nan - n_blank AS n_present, n_null / CAST(rows AS DOUBLE) AS null_share FROM t
