-- Features whose information value reaches 0.02, in input order.
WITH m AS (
  SELECT *, regexp_extract(TransactionStartTime,
    '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?$',
    ['y','mo','d','h','mi','s','fd','f','z','sg','oh','om']) AS tm
  FROM txn_raw
), p AS (
  SELECT *,
    CASE WHEN tm.y <> '' AND try_cast(tm.h AS INT) < 24 AND try_cast(tm.mi AS INT) < 60
              AND try_cast(tm.s AS INT) < 60
              AND coalesce(try_cast(nullif(tm.oh, '') AS INT), 0) <= 18
              AND coalesce(try_cast(nullif(tm.om, '') AS INT), 0) < 60
         THEN epoch_us(try_strptime(tm.y || '-' || tm.mo || '-' || tm.d, '%Y-%m-%d'))
              + (try_cast(tm.h AS BIGINT) * 3600 + try_cast(tm.mi AS BIGINT) * 60
                 + try_cast(tm.s AS BIGINT)) * 1000000
              + try_cast(left(rpad(tm.f, 6, '0'), 6) AS BIGINT)
    END AS local_us,
    (CASE WHEN tm.sg = '-' THEN -1 ELSE 1 END)
      * (coalesce(try_cast(nullif(tm.oh, '') AS BIGINT), 0) * 3600
         + coalesce(try_cast(nullif(tm.om, '') AS BIGINT), 0) * 60) AS off_s
  FROM m
), tx AS (
  SELECT * EXCLUDE (tm, off_s), local_us - off_s * 1000000 AS event_us FROM p
),
agg AS (
  SELECT CustomerId,
         CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_txn_amount,
         CAST(avg(Amount) AS DOUBLE) AS avg_txn_amount,
         CAST(count(Amount) AS BIGINT) AS count_txn,
         CAST(coalesce(stddev_samp(Amount), 0) AS DOUBLE) AS std_txn_amount
  FROM txn_raw WHERE CustomerId IS NOT NULL GROUP BY CustomerId
), feat AS (
  SELECT t.TransactionId, t.CustomerId, t.CurrencyCode, t.CountryCode, t.ProviderId, t.ProductId, t.ProductCategory, t.ChannelId, t.Amount, t.Value, t.TransactionStartTime, t.PricingStrategy, t.FraudResult,
       CAST(hour(make_timestamp(t.local_us)) AS INT) AS txn_hour,
       CAST(day(make_timestamp(t.local_us)) AS INT) AS txn_day,
       CAST(month(make_timestamp(t.local_us)) AS INT) AS txn_month,
       CAST(year(make_timestamp(t.local_us)) AS INT) AS txn_year,
       a.total_txn_amount, a.avg_txn_amount, a.count_txn, a.std_txn_amount
  FROM tx t LEFT JOIN agg a ON t.CustomerId = a.CustomerId
), fsrc AS (SELECT * FROM feat), ed AS (
SELECT
  (SELECT list_sort(list_distinct(quantile_cont(Amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_Amount,
  (SELECT list_sort(list_distinct(quantile_cont(Value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_Value,
  (SELECT list_sort(list_distinct(quantile_cont(total_txn_amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_total_txn_amount,
  (SELECT list_sort(list_distinct(quantile_cont(avg_txn_amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_avg_txn_amount,
  (SELECT list_sort(list_distinct(quantile_cont(count_txn, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_count_txn,
  (SELECT list_sort(list_distinct(quantile_cont(std_txn_amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_std_txn_amount,
  (SELECT list_sort(list_distinct(quantile_cont(txn_hour, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_txn_hour,
  (SELECT list_sort(list_distinct(quantile_cont(txn_day, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_txn_day,
  (SELECT list_sort(list_distinct(quantile_cont(txn_month, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_txn_month,
  (SELECT list_sort(list_distinct(quantile_cont(txn_year, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM fsrc) AS e_txn_year
), binned AS (
  SELECT CAST(FraudResult AS INT) AS y, unnest([{'feature': 'Amount', 'bin': CASE WHEN Amount IS NOT NULL AND Amount >= e_Amount[1] AND Amount <= e_Amount[len(e_Amount)] THEN CAST(greatest(len(list_filter(e_Amount, lambda q: q < Amount)), 1) AS INT) END}, {'feature': 'Value', 'bin': CASE WHEN Value IS NOT NULL AND Value >= e_Value[1] AND Value <= e_Value[len(e_Value)] THEN CAST(greatest(len(list_filter(e_Value, lambda q: q < Value)), 1) AS INT) END}, {'feature': 'total_txn_amount', 'bin': CASE WHEN total_txn_amount IS NOT NULL AND total_txn_amount >= e_total_txn_amount[1] AND total_txn_amount <= e_total_txn_amount[len(e_total_txn_amount)] THEN CAST(greatest(len(list_filter(e_total_txn_amount, lambda q: q < total_txn_amount)), 1) AS INT) END}, {'feature': 'avg_txn_amount', 'bin': CASE WHEN avg_txn_amount IS NOT NULL AND avg_txn_amount >= e_avg_txn_amount[1] AND avg_txn_amount <= e_avg_txn_amount[len(e_avg_txn_amount)] THEN CAST(greatest(len(list_filter(e_avg_txn_amount, lambda q: q < avg_txn_amount)), 1) AS INT) END}, {'feature': 'count_txn', 'bin': CASE WHEN count_txn IS NOT NULL AND count_txn >= e_count_txn[1] AND count_txn <= e_count_txn[len(e_count_txn)] THEN CAST(greatest(len(list_filter(e_count_txn, lambda q: q < count_txn)), 1) AS INT) END}, {'feature': 'std_txn_amount', 'bin': CASE WHEN std_txn_amount IS NOT NULL AND std_txn_amount >= e_std_txn_amount[1] AND std_txn_amount <= e_std_txn_amount[len(e_std_txn_amount)] THEN CAST(greatest(len(list_filter(e_std_txn_amount, lambda q: q < std_txn_amount)), 1) AS INT) END}, {'feature': 'txn_hour', 'bin': CASE WHEN txn_hour IS NOT NULL AND txn_hour >= e_txn_hour[1] AND txn_hour <= e_txn_hour[len(e_txn_hour)] THEN CAST(greatest(len(list_filter(e_txn_hour, lambda q: q < txn_hour)), 1) AS INT) END}, {'feature': 'txn_day', 'bin': CASE WHEN txn_day IS NOT NULL AND txn_day >= e_txn_day[1] AND txn_day <= e_txn_day[len(e_txn_day)] THEN CAST(greatest(len(list_filter(e_txn_day, lambda q: q < txn_day)), 1) AS INT) END}, {'feature': 'txn_month', 'bin': CASE WHEN txn_month IS NOT NULL AND txn_month >= e_txn_month[1] AND txn_month <= e_txn_month[len(e_txn_month)] THEN CAST(greatest(len(list_filter(e_txn_month, lambda q: q < txn_month)), 1) AS INT) END}, {'feature': 'txn_year', 'bin': CASE WHEN txn_year IS NOT NULL AND txn_year >= e_txn_year[1] AND txn_year <= e_txn_year[len(e_txn_year)] THEN CAST(greatest(len(list_filter(e_txn_year, lambda q: q < txn_year)), 1) AS INT) END}]) AS b FROM fsrc, ed
), counts AS (
  SELECT b.feature AS feature, b.bin AS bin, count(*) AS total,
         count(*) FILTER (WHERE y = 1) AS bad, count(*) FILTER (WHERE y = 0) AS good
  FROM binned WHERE b.bin IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT count(*) FILTER (WHERE CAST(FraudResult AS INT) = 1) AS bad_all,
         count(*) FILTER (WHERE CAST(FraudResult AS INT) = 0) AS good_all FROM fsrc
), grid AS (SELECT 'Amount' AS feature, CAST(unnest(range(1, greatest(len(e_Amount) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'Value' AS feature, CAST(unnest(range(1, greatest(len(e_Value) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'total_txn_amount' AS feature, CAST(unnest(range(1, greatest(len(e_total_txn_amount) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'avg_txn_amount' AS feature, CAST(unnest(range(1, greatest(len(e_avg_txn_amount) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'count_txn' AS feature, CAST(unnest(range(1, greatest(len(e_count_txn) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'std_txn_amount' AS feature, CAST(unnest(range(1, greatest(len(e_std_txn_amount) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'txn_hour' AS feature, CAST(unnest(range(1, greatest(len(e_txn_hour) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'txn_day' AS feature, CAST(unnest(range(1, greatest(len(e_txn_day) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'txn_month' AS feature, CAST(unnest(range(1, greatest(len(e_txn_month) - 1, 1) + 1)) AS INT) AS bin FROM ed UNION ALL SELECT 'txn_year' AS feature, CAST(unnest(range(1, greatest(len(e_txn_year) - 1, 1) + 1)) AS INT) AS bin FROM ed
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
SELECT feature, iv, CAST(list_position(['Amount', 'Value', 'total_txn_amount', 'avg_txn_amount', 'count_txn', 'std_txn_amount', 'txn_hour', 'txn_day', 'txn_month', 'txn_year'], feature) AS INT) AS position
FROM (SELECT feature, sum(iv) AS iv FROM bins GROUP BY feature)
WHERE iv >= 0.02 ORDER BY position
