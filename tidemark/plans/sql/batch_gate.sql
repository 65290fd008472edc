-- Bad values of each column in the newest batch against their usual share.
WITH rows_of AS (SELECT true AS newest, * FROM subscriber_batch UNION ALL BY NAME SELECT false AS newest, * FROM subscriber_history),
counts AS (SELECT newest, count(*) AS n,
  count(*) FILTER (customerID IS NULL OR NOT regexp_matches(customerID, '^[0-9]{4}[A-Z]{5}$')) AS customerID,
  count(*) FILTER (gender IS NULL OR gender NOT IN ('Male', 'Female')) AS gender,
  count(*) FILTER (SeniorCitizen IS NULL OR SeniorCitizen NOT BETWEEN 0 AND 1) AS SeniorCitizen,
  count(*) FILTER (Partner IS NULL OR Partner NOT IN ('Yes', 'No')) AS Partner,
  count(*) FILTER (Dependents IS NULL OR Dependents NOT IN ('Yes', 'No')) AS Dependents,
  count(*) FILTER (tenure IS NULL OR tenure NOT BETWEEN 0 AND 72) AS tenure,
  count(*) FILTER (PhoneService IS NULL OR PhoneService NOT IN ('Yes', 'No')) AS PhoneService,
  count(*) FILTER (MultipleLines IS NULL OR MultipleLines NOT IN ('Yes', 'No', 'No phone service')) AS MultipleLines,
  count(*) FILTER (InternetService IS NULL OR InternetService NOT IN ('DSL', 'Fiber optic', 'No')) AS InternetService,
  count(*) FILTER (OnlineSecurity IS NULL OR OnlineSecurity NOT IN ('Yes', 'No', 'No internet service')) AS OnlineSecurity,
  count(*) FILTER (OnlineBackup IS NULL OR OnlineBackup NOT IN ('Yes', 'No', 'No internet service')) AS OnlineBackup,
  count(*) FILTER (DeviceProtection IS NULL OR DeviceProtection NOT IN ('Yes', 'No', 'No internet service')) AS DeviceProtection,
  count(*) FILTER (TechSupport IS NULL OR TechSupport NOT IN ('Yes', 'No', 'No internet service')) AS TechSupport,
  count(*) FILTER (StreamingTV IS NULL OR StreamingTV NOT IN ('Yes', 'No', 'No internet service')) AS StreamingTV,
  count(*) FILTER (StreamingMovies IS NULL OR StreamingMovies NOT IN ('Yes', 'No', 'No internet service')) AS StreamingMovies,
  count(*) FILTER (Contract IS NULL OR Contract NOT IN ('Month-to-month', 'One year', 'Two year')) AS Contract,
  count(*) FILTER (PaperlessBilling IS NULL OR PaperlessBilling NOT IN ('Yes', 'No')) AS PaperlessBilling,
  count(*) FILTER (PaymentMethod IS NULL OR PaymentMethod NOT IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check')) AS PaymentMethod,
  count(*) FILTER (MonthlyCharges IS NULL OR isnan(MonthlyCharges) OR MonthlyCharges NOT BETWEEN 15 AND 125) AS MonthlyCharges,
  count(*) FILTER (TotalCharges IS NULL OR NOT (regexp_matches(TotalCharges, '^[0-9]+(\.[0-9]+)?$') OR (TotalCharges = ' ' AND coalesce(tenure = 0, false)))) AS TotalCharges,
  count(*) FILTER (Churn IS NULL OR Churn NOT IN ('Yes', 'No')) AS Churn FROM rows_of GROUP BY newest),
bad AS (UNPIVOT counts ON customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn INTO NAME column_name VALUE bad),
shares AS (SELECT b.column_name, b.bad AS bad_rows, b.n, b.bad / b.n AS batch_share, h.bad / h.n AS usual_share
  FROM bad b JOIN bad h ON h.column_name = b.column_name AND b.newest AND NOT h.newest),
limits AS (SELECT *, usual_share + 3 * sqrt(usual_share * (1 - usual_share) / n) AS max_share FROM shares)
SELECT column_name, bad_rows, batch_share, usual_share, max_share, batch_share > max_share AS alarm FROM limits
