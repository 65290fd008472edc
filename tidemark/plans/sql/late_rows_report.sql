-- Rows landed per UTC day and how many were late.
WITH t AS (SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS landing_day, date_diff('day', make_date(CAST(batch_id // 10000 AS BIGINT), CAST((batch_id // 100) % 100 AS BIGINT), CAST(batch_id % 100 AS BIGINT)), CAST(timezone('UTC', recorded_at) AS DATE)) AS lateness, batch_id FROM subscriber_history)
SELECT landing_day, count(*) AS landed, count(*) FILTER (WHERE lateness > 0) AS late,
       CAST(coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) AS INTEGER) AS max_lateness_days,
       count(DISTINCT batch_id) FILTER (WHERE lateness > 0) AS batches
FROM t GROUP BY landing_day
