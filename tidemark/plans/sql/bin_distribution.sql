-- Smoothed bin proportions and PSI terms.
WITH base_rows AS (SELECT * FROM subscriber_history WHERE gender IS NOT NULL AND SeniorCitizen IS NOT NULL AND Partner IS NOT NULL AND Dependents IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL AND OnlineSecurity IS NOT NULL AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL AND TechSupport IS NOT NULL AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL AND Contract IS NOT NULL AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL AND Churn IS NOT NULL AND NOT isnan(MonthlyCharges)),
cur_rows AS (SELECT * FROM subscriber_batch WHERE gender IS NOT NULL AND SeniorCitizen IS NOT NULL AND Partner IS NOT NULL AND Dependents IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL AND OnlineSecurity IS NOT NULL AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL AND TechSupport IS NOT NULL AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL AND Contract IS NOT NULL AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL AND Churn IS NOT NULL AND NOT isnan(MonthlyCharges)),
features AS (SELECT * FROM (VALUES ('SeniorCitizen'), ('tenure'), ('MonthlyCharges')) t(feature)),
b AS (SELECT 0 AS g, 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS DOUBLE) AS x FROM base_rows
  UNION ALL SELECT 0 AS g, 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM base_rows
  UNION ALL SELECT 0 AS g, 'MonthlyCharges' AS feature, CAST(MonthlyCharges AS DOUBLE) AS x FROM base_rows),
c AS (SELECT 0 AS g, 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS DOUBLE) AS x FROM cur_rows
  UNION ALL SELECT 0 AS g, 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM cur_rows
  UNION ALL SELECT 0 AS g, 'MonthlyCharges' AS feature, CAST(MonthlyCharges AS DOUBLE) AS x FROM cur_rows),
keys AS (SELECT 0 AS g),
cmp AS (SELECT keys.g, features.feature FROM keys CROSS JOIN features),
bstats AS (
  SELECT feature,
         min(x) FILTER (WHERE NOT isnan(x)) AS lo,
         max(x) FILTER (WHERE NOT isnan(x)) AS hi,
         count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS miss,
         count(*) AS base_rows
  FROM b GROUP BY feature),
bounds AS (
  SELECT cmp.g, cmp.feature, bs.lo, bs.hi, coalesce(bs.miss, 0) AS miss,
         coalesce(bs.base_rows, 0) AS base_rows
  FROM cmp LEFT JOIN bstats bs ON bs.feature = cmp.feature),
bbin AS (
  SELECT b.feature, CAST(b.x >= bs.lo + 1 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 2 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 3 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 4 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 5 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 6 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 7 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 8 * ((bs.hi - bs.lo) / 10) AS INTEGER) + CAST(b.x >= bs.lo + 9 * ((bs.hi - bs.lo) / 10) AS INTEGER) AS bin, count(*) AS n
  FROM b JOIN bstats bs ON bs.feature = b.feature
  WHERE NOT isnan(b.x) AND b.x >= bs.lo AND b.x <= bs.hi
  GROUP BY ALL),
cbin AS (
  SELECT c.g, c.feature, CAST(c.x >= bo.lo + 1 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 2 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 3 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 4 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 5 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 6 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 7 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 8 * ((bo.hi - bo.lo) / 10) AS INTEGER) + CAST(c.x >= bo.lo + 9 * ((bo.hi - bo.lo) / 10) AS INTEGER) AS bin, count(*) AS n
  FROM c JOIN bounds bo ON bo.g = c.g AND bo.feature = c.feature
  WHERE NOT isnan(c.x) AND c.x >= bo.lo AND c.x <= bo.hi
  GROUP BY ALL),
ctail AS (
  SELECT c.g, c.feature, count(*) AS cur_rows,
         count(*) FILTER (WHERE NOT isnan(c.x) AND c.x < bo.lo) AS n_below,
         count(*) FILTER (WHERE NOT isnan(c.x) AND c.x > bo.hi) AS n_above,
         count(*) FILTER (WHERE c.x IS NULL OR isnan(c.x)) AS n_null
  FROM c JOIN bounds bo ON bo.g = c.g AND bo.feature = c.feature
  GROUP BY c.g, c.feature),
grid AS (
  SELECT bo.g, bo.feature, bo.lo, bo.hi, r.bin,
         bo.lo + r.bin * ((bo.hi - bo.lo) / 10) AS bin_lo,
         CASE WHEN r.bin = 9 THEN bo.hi ELSE bo.lo + (r.bin + 1) * ((bo.hi - bo.lo) / 10) END AS bin_hi
  FROM bounds bo CROSS JOIN range(10) r(bin)
  WHERE bo.lo < bo.hi),
cells0 AS (
  SELECT gr.*, coalesce(bb.n, 0) AS nb, coalesce(cb.n, 0) AS nc
  FROM grid gr
  LEFT JOIN bbin bb ON bb.feature = gr.feature AND bb.bin = gr.bin
  LEFT JOIN cbin cb ON cb.g = gr.g AND cb.feature = gr.feature AND cb.bin = gr.bin),
totals AS (SELECT g, feature, CAST(sum(nb) AS DOUBLE) AS tb, CAST(sum(nc) AS DOUBLE) AS tc FROM cells0 GROUP BY g, feature),
dens AS (
  SELECT c0.*, t.tb, t.tc,
         c0.nb / (c0.bin_hi - c0.bin_lo) / t.tb + 1e-6 AS db,
         CASE WHEN t.tc > 0 THEN c0.nc / (c0.bin_hi - c0.bin_lo) / t.tc + 1e-6 END AS dc
  FROM cells0 c0 JOIN totals t ON t.g = c0.g AND t.feature = c0.feature),
cells AS (
  SELECT d.*, d.db / sum(d.db) OVER (PARTITION BY d.g, d.feature) AS p,
         d.dc / sum(d.dc) OVER (PARTITION BY d.g, d.feature) AS q
  FROM dens d),
sums AS (SELECT g, feature, sum((p - q) * ln(p / q)) AS psi_sum, max(tc) AS tc FROM cells GROUP BY g, feature),
judged AS (
  SELECT bo.g, bo.feature, bo.base_rows, coalesce(ct.cur_rows, 0) AS cur_rows,
         CASE WHEN bo.miss > 0 THEN 'null_in_baseline'
              WHEN bo.lo IS NULL OR bo.lo >= bo.hi THEN 'constant_baseline'
              WHEN coalesce(s.tc, 0) = 0 THEN 'no_current_in_range'
              ELSE 'ok' END AS status,
         s.psi_sum,
         coalesce(ct.n_below, 0) AS n_below, coalesce(ct.n_above, 0) AS n_above,
         coalesce(ct.n_null, 0) AS n_null
  FROM bounds bo
  LEFT JOIN sums s ON s.g = bo.g AND s.feature = bo.feature
  LEFT JOIN ctail ct ON ct.g = bo.g AND ct.feature = bo.feature),
result AS (
  SELECT g, feature, base_rows, cur_rows, status,
         CASE WHEN status = 'ok' THEN psi_sum END AS psi,
         coalesce(CASE WHEN status = 'ok' THEN psi_sum END > CAST(0.1 AS DOUBLE), false) AS drifted,
         n_below, n_above, n_null
  FROM judged)
SELECT feature, CAST(bin AS INTEGER) AS bin, p, q, (p - q) * ln(p / q) AS contribution FROM cells
