-- Batches whose every distinct row occurs at least twice.
WITH copies AS (SELECT batch_id, count(*) AS copies FROM subscriber_history GROUP BY customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, batch_id, recorded_at)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, min(copies) AS min_copies
FROM copies GROUP BY batch_id HAVING min(copies) >= 2
