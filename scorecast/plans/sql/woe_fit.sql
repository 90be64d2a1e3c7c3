-- WoE per quantile bin of Amount and Value against the fraud flag.
WITH ed AS (
SELECT
  (SELECT list_sort(list_distinct(quantile_cont(Amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM txn_raw) AS e_Amount,
  (SELECT list_sort(list_distinct(quantile_cont(Value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM txn_raw) AS e_Value
), binned AS (
  SELECT CAST(FraudResult AS INT) AS y, unnest([{'feature': 'Amount', 'bin': CASE WHEN Amount IS NOT NULL AND Amount >= e_Amount[1] AND Amount <= e_Amount[len(e_Amount)] THEN CAST(greatest(len(list_filter(e_Amount, lambda q: q < Amount)), 1) AS INT) END}, {'feature': 'Value', 'bin': CASE WHEN Value IS NOT NULL AND Value >= e_Value[1] AND Value <= e_Value[len(e_Value)] THEN CAST(greatest(len(list_filter(e_Value, lambda q: q < Value)), 1) AS INT) END}]) AS b FROM txn_raw, ed
), counts AS (
  SELECT b.feature AS feature, b.bin AS bin, count(*) AS total,
         count(*) FILTER (WHERE y = 1) AS bad, count(*) FILTER (WHERE y = 0) AS good
  FROM binned WHERE b.bin IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT count(*) FILTER (WHERE CAST(FraudResult AS INT) = 1) AS bad_all,
         count(*) FILTER (WHERE CAST(FraudResult AS INT) = 0) AS good_all FROM txn_raw
), grid AS (SELECT 'Amount' AS feature, CAST(unnest(range(1, greatest(len(e_Amount) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'Value' AS feature, CAST(unnest(range(1, greatest(len(e_Value) - 1, 1) + 1)) AS INT) AS bin FROM ed
), full_counts AS (
  SELECT g.feature, g.bin, CAST(coalesce(c.total, 0) AS BIGINT) AS total,
         CAST(coalesce(c.bad, 0) AS BIGINT) AS bad, CAST(coalesce(c.good, 0) AS BIGINT) AS good
  FROM grid g LEFT JOIN counts c ON g.feature = c.feature AND g.bin = c.bin
), shares AS (
  SELECT f.*, greatest(coalesce(bad / nullif(bad_all, 0), 0), 1e-6) AS bad_pct,
         greatest(coalesce(good / nullif(good_all, 0), 0), 1e-6) AS good_pct,
         bad_all > 0 AND good_all > 0 AS two_class
  FROM full_counts f, totals
), woe AS (
  SELECT feature, bin, total, bad, good, bad_pct, good_pct,
         CASE WHEN two_class AND total > 0 THEN ln(good_pct / bad_pct) ELSE 0.0 END AS woe, two_class
  FROM shares
), bins AS (
  SELECT feature, bin, total, bad, good, bad_pct, good_pct, woe,
         CASE WHEN two_class THEN (good_pct - bad_pct) * woe ELSE 0.0 END AS iv
  FROM woe
)
SELECT * FROM bins
