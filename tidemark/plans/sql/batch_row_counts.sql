-- Per batch of history and current batch: rows, distinct rows and ids, landing span, late rows.
WITH t AS (SELECT 'history' AS source, * FROM subscriber_history UNION ALL SELECT 'batch' AS source, * FROM subscriber_batch),
base AS (SELECT source, batch_id, count(*) AS rows, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
                count(*) FILTER (WHERE CAST(timezone('UTC', recorded_at) AS DATE) > make_date(CAST(batch_id // 10000 AS BIGINT), CAST((batch_id // 100) % 100 AS BIGINT), CAST(batch_id % 100 AS BIGINT))) AS late_rows FROM t GROUP BY source, batch_id),
d AS (SELECT source, batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM t) GROUP BY source, batch_id),
i AS (SELECT source, batch_id, count(DISTINCT customerID) AS distinct_ids FROM t GROUP BY source, batch_id)
SELECT base.source, base.batch_id, base.rows, d.distinct_rows, i.distinct_ids, base.first_recorded_at, base.last_recorded_at, base.late_rows
FROM base JOIN d USING (source, batch_id) JOIN i USING (source, batch_id)
