-- Exact and attribute-level repeats in the history.
SELECT (SELECT count(*) FROM subscriber_history) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_history)) AS distinct_rows,
       (SELECT count(*) FROM subscriber_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_history)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM subscriber_history)) AS distinct_attributes,
       (SELECT count(*) FROM subscriber_history) - (SELECT count(*) FROM (SELECT DISTINCT gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM subscriber_history)) AS attribute_repeats
