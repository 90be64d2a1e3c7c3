-- Every transaction with its customer's amount aggregates.
WITH agg AS (
  SELECT CustomerId,
         CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_txn_amount,
         CAST(avg(Amount) AS DOUBLE) AS avg_txn_amount,
         CAST(count(Amount) AS BIGINT) AS count_txn,
         CAST(coalesce(stddev_samp(Amount), 0) AS DOUBLE) AS std_txn_amount
  FROM txn_raw WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT t.TransactionId, t.CustomerId, t.CurrencyCode, t.CountryCode, t.ProviderId, t.ProductId, t.ProductCategory, t.ChannelId, t.Amount, t.Value, t.TransactionStartTime, t.PricingStrategy, t.FraudResult, a.total_txn_amount, a.avg_txn_amount, a.count_txn, a.std_txn_amount
FROM txn_raw t LEFT JOIN agg a ON t.CustomerId = a.CustomerId
