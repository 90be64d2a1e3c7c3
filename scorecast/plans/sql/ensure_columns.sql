-- The raw export with missing model inputs added as null doubles.
SELECT TransactionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult,
       CAST(NULL AS DOUBLE) AS total_txn_amount, CAST(NULL AS DOUBLE) AS avg_txn_amount, CAST(NULL AS DOUBLE) AS count_txn, CAST(NULL AS DOUBLE) AS std_txn_amount, CAST(NULL AS DOUBLE) AS txn_hour, CAST(NULL AS DOUBLE) AS txn_day, CAST(NULL AS DOUBLE) AS txn_month, CAST(NULL AS DOUBLE) AS txn_year
FROM txn_raw
