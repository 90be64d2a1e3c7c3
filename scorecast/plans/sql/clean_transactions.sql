-- One clean row per transaction of the export and the delivered CSV lines.
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM txn_csv_lines
), fields AS (
  SELECT file_name, line_no, list_transform(
    regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda x: nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM lines WHERE trim(t) <> '' AND t NOT LIKE 'TransactionId,CustomerId,%'
), merged AS (
  SELECT NULL AS file_name, NULL AS line_no, * FROM txn_raw
  UNION ALL
  SELECT file_name, line_no, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8],
         try_cast(f[9] AS DOUBLE), try_cast(f[10] AS DOUBLE), f[11], f[12], try_cast(f[13] AS INT)
  FROM fields
), spelled AS (
  SELECT file_name, line_no, TransactionId, nullif(trim(CustomerId), '') AS CustomerId,
         upper(nullif(trim(CurrencyCode), '')) AS CurrencyCode,
         nullif(trim(CountryCode), '') AS CountryCode, nullif(trim(ProviderId), '') AS ProviderId,
         nullif(trim(ProductId), '') AS ProductId,
         replace(lower(nullif(trim(ProductCategory), '')), ' ', '_') AS ProductCategory,
         nullif(trim(ChannelId), '') AS ChannelId,
         CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount,
         CASE WHEN NOT isnan("Value") THEN "Value" END AS "Value",
         nullif(trim(TransactionStartTime), '') AS TransactionStartTime,
         nullif(trim(PricingStrategy), '') AS PricingStrategy, FraudResult
  FROM merged
), m AS (
  SELECT *, regexp_extract(TransactionStartTime,
    '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?$',
    ['y','mo','d','h','mi','s','fd','f','z','sg','oh','om']) AS tm
  FROM spelled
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
), timed AS (
  SELECT * EXCLUDE (tm, off_s, local_us), make_timestamp(local_us - off_s * 1000000) AS event_time
  FROM p
)
SELECT * EXCLUDE (file_name, line_no) FROM timed
WHERE TransactionId IS NOT NULL AND CustomerId IS NOT NULL AND Amount IS NOT NULL
  AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TransactionId
                           ORDER BY file_name DESC NULLS LAST, line_no DESC NULLS LAST) = 1
