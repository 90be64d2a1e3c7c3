-- Valid requests with their customer's stored aggregates.
WITH raw AS (
  SELECT request_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS jp
  FROM score_requests
), obj AS (
  SELECT request_id, received_at, CASE WHEN json_type(jp) = 'OBJECT' THEN jp END AS payload,
         coalesce(json_type(jp) = 'OBJECT', FALSE) AS is_obj
  FROM raw
), req AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(payload, '$.CustomerId') END AS t_cust,
    CASE WHEN is_obj THEN json_type(payload, '$.Amount') END AS t_amt,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.Amount') END AS s_amt,
    CASE WHEN is_obj THEN json_type(payload, '$.Value') END AS t_val,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.Value') END AS s_val,
    CASE WHEN is_obj THEN json_type(payload, '$.TransactionStartTime') END AS t_time,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.TransactionStartTime') END AS TransactionStartTime
  FROM obj
), m AS (
  SELECT *, regexp_extract(TransactionStartTime,
    '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?$',
    ['y','mo','d','h','mi','s','fd','f','z','sg','oh','om']) AS tm
  FROM req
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
), v AS (
  SELECT *,
    CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(s_amt AS DOUBLE)
         WHEN t_amt = 'VARCHAR' AND regexp_full_match(s_amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(s_amt AS DOUBLE) END AS amt,
    CASE WHEN t_val IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(s_val AS DOUBLE)
         WHEN t_val = 'VARCHAR' AND regexp_full_match(s_val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(s_val AS DOUBLE) END AS val
  FROM tx
), checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(is_obj, FALSE) THEN 'invalid_json'
         WHEN t_cust IS DISTINCT FROM 'VARCHAR' THEN 'missing_customer'
         WHEN t_amt IS NULL OR t_amt = 'NULL' THEN 'missing_amount'
         WHEN amt IS NULL THEN 'amount_not_numeric'
         WHEN NOT (amt > 0) THEN 'amount_not_positive'
         WHEN t_time IS DISTINCT FROM 'VARCHAR' OR event_us IS NULL THEN 'invalid_time'
    END AS reject_reason
  FROM v
), fields AS (
  SELECT request_id, received_at, reject_reason IS NULL AS is_valid, reject_reason,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.CustomerId') END AS CustomerId,
    amt AS Amount, val AS Value,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.CurrencyCode') END AS CurrencyCode,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.CountryCode') END AS CountryCode,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.ProductCategory') END AS ProductCategory,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.PricingStrategy') END AS PricingStrategy,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.ChannelId') END AS ChannelId,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.ProviderId') END AS ProviderId,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.ProductId') END AS ProductId,
    TransactionStartTime
  FROM checked
), agg AS (
  SELECT CustomerId,
         CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_txn_amount,
         CAST(avg(Amount) AS DOUBLE) AS avg_txn_amount,
         CAST(count(Amount) AS BIGINT) AS count_txn,
         CAST(coalesce(stddev_samp(Amount), 0) AS DOUBLE) AS std_txn_amount
  FROM txn_raw WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT f.request_id, f.CustomerId, a.total_txn_amount, a.avg_txn_amount, a.count_txn, a.std_txn_amount
FROM fields f JOIN agg a ON f.CustomerId = a.CustomerId AND f.CustomerId <> ''
WHERE f.is_valid
