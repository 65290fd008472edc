-- Exact seeded 80/20 split of the raw history.
WITH keyed AS (
  SELECT *, concat_ws('|', coalesce(customerID, ''), CAST(batch_id AS VARCHAR), CAST(epoch_us(recorded_at) AS VARCHAR)) AS k
  FROM subscriber_history),
hashed AS (SELECT *, CAST(('0x' || substr(md5('42:split:' || k), 1, 8)) AS BIGINT) AS h FROM keyed),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, k) AS rn, count(*) OVER () AS n FROM hashed),
sided AS (SELECT *, CASE WHEN rn <= ceil(CAST(0.2 AS DOUBLE) * n) THEN 'test' ELSE 'train' END AS side FROM ranked)
SELECT customerID, batch_id, recorded_at, side FROM sided
