-- Calendar parts and customer amount aggregates on every transaction.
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
)
SELECT * FROM feat
