-- Values of the watched columns in complete rows, counted per batch; the newest
-- batch's own rows replace what the history holds of its batch_ids.
WITH joined AS (
  SELECT * FROM subscriber_history
  WHERE batch_id NOT IN (SELECT batch_id FROM subscriber_batch)
  UNION ALL SELECT * FROM subscriber_batch),
complete AS (
  SELECT batch_id, SeniorCitizen, tenure, MonthlyCharges FROM joined
  WHERE gender IS NOT NULL AND SeniorCitizen IS NOT NULL AND Partner IS NOT NULL
    AND Dependents IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL
    AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL AND OnlineSecurity IS NOT NULL
    AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL AND TechSupport IS NOT NULL
    AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL AND Contract IS NOT NULL
    AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL AND TotalCharges IS NOT NULL
    AND Churn IS NOT NULL AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)),
long AS (
  SELECT batch_id, 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS DOUBLE) AS value FROM complete
  UNION ALL SELECT batch_id, 'tenure', CAST(tenure AS DOUBLE) FROM complete
  UNION ALL SELECT batch_id, 'MonthlyCharges', MonthlyCharges + 0.0 FROM complete)
SELECT batch_id, feature, value, count(*) AS rows FROM long GROUP BY ALL
