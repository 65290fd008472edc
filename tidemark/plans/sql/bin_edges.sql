-- Equal-width edges over the complete history's range.
WITH base_rows AS (SELECT * FROM subscriber_history WHERE gender IS NOT NULL AND SeniorCitizen IS NOT NULL AND Partner IS NOT NULL AND Dependents IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL AND OnlineSecurity IS NOT NULL AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL AND TechSupport IS NOT NULL AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL AND Contract IS NOT NULL AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL AND Churn IS NOT NULL AND NOT isnan(MonthlyCharges)),
b AS (SELECT 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS DOUBLE) AS x FROM base_rows
  UNION ALL SELECT 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM base_rows
  UNION ALL SELECT 'MonthlyCharges' AS feature, CAST(MonthlyCharges AS DOUBLE) AS x FROM base_rows),
bounds AS (SELECT feature, min(x) FILTER (WHERE NOT isnan(x)) AS lo, max(x) FILTER (WHERE NOT isnan(x)) AS hi FROM b GROUP BY feature)
SELECT feature, lo, hi,
       CASE WHEN lo IS NOT NULL THEN list_transform(range(11), lambda i: CASE WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END) END AS edges
FROM bounds
