-- Raw churn spellings, their code, rows and share.
SELECT Churn AS churn_text, CAST(CASE WHEN Churn = 'No' THEN 0 ELSE 1 END AS INTEGER) AS code, count(*) AS rows, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM subscriber_history) AS share FROM subscriber_history GROUP BY Churn
