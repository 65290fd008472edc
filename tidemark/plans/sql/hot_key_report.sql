-- The ten ids with the most history rows.
WITH c AS (SELECT customerID, count(*) AS rows FROM subscriber_history WHERE customerID IS NOT NULL GROUP BY customerID),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, customerID ASC) AS rank FROM c)
SELECT customerID, rows, rows / (SELECT CAST(count(*) AS DOUBLE) FROM subscriber_history) AS share, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
