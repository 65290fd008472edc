-- Yes/no columns coded 0 for exactly 'No', else 1.
SELECT customerID, batch_id, recorded_at, CAST(CASE WHEN Partner = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Partner, CAST(CASE WHEN Dependents = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Dependents, CAST(CASE WHEN PhoneService = 'No' THEN 0 ELSE 1 END AS INTEGER) AS PhoneService, CAST(CASE WHEN PaperlessBilling = 'No' THEN 0 ELSE 1 END AS INTEGER) AS PaperlessBilling, CAST(CASE WHEN Churn = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Churn FROM subscriber_history
