-- Each column's last non-null value per customer, in time order.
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
  SELECT *, local_us - off_s * 1000000 AS event_us FROM p
)
SELECT arg_max(TransactionId, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE TransactionId IS NOT NULL) AS TransactionId,
       CustomerId,
       arg_max(CurrencyCode, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE CurrencyCode IS NOT NULL) AS CurrencyCode,
       arg_max(CountryCode, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE CountryCode IS NOT NULL) AS CountryCode,
       arg_max(ProviderId, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE ProviderId IS NOT NULL) AS ProviderId,
       arg_max(ProductId, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE ProductId IS NOT NULL) AS ProductId,
       arg_max(ProductCategory, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE ProductCategory IS NOT NULL) AS ProductCategory,
       arg_max(ChannelId, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE ChannelId IS NOT NULL) AS ChannelId,
       arg_max(Amount, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE Amount IS NOT NULL) AS Amount,
       arg_max(Value, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE Value IS NOT NULL) AS Value,
       arg_max(TransactionStartTime, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE TransactionStartTime IS NOT NULL) AS TransactionStartTime,
       arg_max(PricingStrategy, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE PricingStrategy IS NOT NULL) AS PricingStrategy,
       arg_max(FraudResult, (event_us IS NOT NULL, coalesce(event_us, 0), TransactionId)) FILTER (WHERE FraudResult IS NOT NULL) AS FraudResult
FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
