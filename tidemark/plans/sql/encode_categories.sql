-- History rows with every codebook column coded.
SELECT customerID, CAST(CASE WHEN gender = 'Female' THEN 0 ELSE 1 END AS INTEGER) AS gender, SeniorCitizen, CAST(CASE WHEN Partner = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Partner, CAST(CASE WHEN Dependents = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Dependents, tenure, CAST(CASE WHEN PhoneService = 'No' THEN 0 ELSE 1 END AS INTEGER) AS PhoneService, CAST(CASE WHEN MultipleLines = 'No' THEN 0 WHEN MultipleLines = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS MultipleLines, CAST(CASE WHEN InternetService = 'No' THEN 0 WHEN InternetService = 'DSL' THEN 1 ELSE 2 END AS INTEGER) AS InternetService, CAST(CASE WHEN OnlineSecurity = 'No' THEN 0 WHEN OnlineSecurity = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS OnlineSecurity, CAST(CASE WHEN OnlineBackup = 'No' THEN 0 WHEN OnlineBackup = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS OnlineBackup, CAST(CASE WHEN DeviceProtection = 'No' THEN 0 WHEN DeviceProtection = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS DeviceProtection, CAST(CASE WHEN TechSupport = 'No' THEN 0 WHEN TechSupport = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS TechSupport, CAST(CASE WHEN StreamingTV = 'No' THEN 0 WHEN StreamingTV = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS StreamingTV, CAST(CASE WHEN StreamingMovies = 'No' THEN 0 WHEN StreamingMovies = 'Yes' THEN 1 ELSE 2 END AS INTEGER) AS StreamingMovies, CAST(CASE WHEN Contract = 'Month-to-month' THEN 0 WHEN Contract = 'One year' THEN 1 ELSE 2 END AS INTEGER) AS Contract, CAST(CASE WHEN PaperlessBilling = 'No' THEN 0 ELSE 1 END AS INTEGER) AS PaperlessBilling, CAST(CASE WHEN PaymentMethod = 'Bank transfer (automatic)' THEN 0 WHEN PaymentMethod = 'Credit card (automatic)' THEN 1 WHEN PaymentMethod = 'Electronic check' THEN 2 ELSE 3 END AS INTEGER) AS PaymentMethod, MonthlyCharges, TotalCharges, CAST(CASE WHEN Churn = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Churn, batch_id, recorded_at FROM subscriber_history
