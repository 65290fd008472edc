-- Service columns coded 0 'No', 1 'Yes', else 2.
SELECT customerID, batch_id, recorded_at, CAST(CASE WHEN MultipleLines = 'No' THEN 0 WHEN MultipleLines = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS MultipleLines, CAST(CASE WHEN OnlineSecurity = 'No' THEN 0 WHEN OnlineSecurity = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS OnlineSecurity, CAST(CASE WHEN OnlineBackup = 'No' THEN 0 WHEN OnlineBackup = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS OnlineBackup, CAST(CASE WHEN DeviceProtection = 'No' THEN 0 WHEN DeviceProtection = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS DeviceProtection, CAST(CASE WHEN TechSupport = 'No' THEN 0 WHEN TechSupport = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS TechSupport, CAST(CASE WHEN StreamingTV = 'No' THEN 0 WHEN StreamingTV = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS StreamingTV, CAST(CASE WHEN StreamingMovies = 'No' THEN 0 WHEN StreamingMovies = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS StreamingMovies FROM subscriber_history
