-- Each row's copies divided by the fewest copies any row of its batch has.
WITH copies AS (
  SELECT COLUMNS(*), count(*) AS n FROM subscriber_history GROUP BY ALL),
kept AS (
  SELECT *, n // min(n) OVER (PARTITION BY batch_id) AS times FROM copies)
SELECT * EXCLUDE (n, times, copy)
FROM (SELECT *, unnest(range(times)) AS copy FROM kept)
