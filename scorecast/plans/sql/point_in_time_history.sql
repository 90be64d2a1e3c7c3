-- Each transaction with its customer's amount aggregates over strictly earlier instants.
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
  SELECT TransactionId, CustomerId, Amount, local_us - off_s * 1000000 AS event_us FROM p
)
SELECT TransactionId, CustomerId,
  CASE WHEN known THEN coalesce(sum(Amount) OVER earlier, 0) END AS total_txn_amount,
  CASE WHEN known THEN avg(Amount) OVER earlier END AS avg_txn_amount,
  CASE WHEN known THEN count(Amount) OVER earlier END AS count_txn,
  CASE WHEN known THEN coalesce(stddev_samp(Amount) OVER earlier, 0) END AS std_txn_amount
FROM (SELECT *, CustomerId IS NOT NULL AND event_us IS NOT NULL AS known FROM tx)
WINDOW earlier AS (PARTITION BY CustomerId, known ORDER BY event_us
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
