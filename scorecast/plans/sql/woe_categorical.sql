-- WoE of each product category against the fraud flag.
WITH counts AS (
  SELECT ProductCategory AS value, count(*) AS total,
         count(*) FILTER (WHERE FraudResult = 1) AS bad, count(*) FILTER (WHERE FraudResult = 0) AS good
  FROM txn_raw WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory
), totals AS (
  SELECT count(*) FILTER (WHERE FraudResult = 1) AS bad_all, count(*) FILTER (WHERE FraudResult = 0) AS good_all FROM txn_raw
), shares AS (
  SELECT value, CAST(total AS BIGINT) AS total, CAST(bad AS BIGINT) AS bad, CAST(good AS BIGINT) AS good,
         greatest(coalesce(bad / nullif(bad_all, 0), 0), 1e-6) AS bad_pct,
         greatest(coalesce(good / nullif(good_all, 0), 0), 1e-6) AS good_pct,
         bad_all > 0 AND good_all > 0 AS two_class
  FROM counts, totals
)
SELECT value, total, bad, good, bad_pct, good_pct,
       CASE WHEN two_class THEN ln(good_pct / bad_pct) ELSE 0.0 END AS woe,
       CASE WHEN two_class THEN (good_pct - bad_pct) * ln(good_pct / bad_pct) ELSE 0.0 END AS iv
FROM shares
