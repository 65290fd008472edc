-- Both charges as 32-bit floats; non-numbers become NULL.
SELECT customerID, batch_id, recorded_at, CAST(MonthlyCharges AS FLOAT) AS MonthlyCharges, CASE WHEN regexp_matches(TotalCharges, '^\s*NaN\s*$') THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(TotalCharges, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(TotalCharges, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) AS FLOAT) END AS TotalCharges FROM subscriber_history
