-- Missing count and share per column.
SELECT 'TransactionId' AS column_name, CAST(count(*) FILTER (WHERE TransactionId IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE TransactionId IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'CustomerId' AS column_name, CAST(count(*) FILTER (WHERE CustomerId IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE CustomerId IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'CurrencyCode' AS column_name, CAST(count(*) FILTER (WHERE CurrencyCode IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE CurrencyCode IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'CountryCode' AS column_name, CAST(count(*) FILTER (WHERE CountryCode IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE CountryCode IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'ProviderId' AS column_name, CAST(count(*) FILTER (WHERE ProviderId IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE ProviderId IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'ProductId' AS column_name, CAST(count(*) FILTER (WHERE ProductId IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE ProductId IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'ProductCategory' AS column_name, CAST(count(*) FILTER (WHERE ProductCategory IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE ProductCategory IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'ChannelId' AS column_name, CAST(count(*) FILTER (WHERE ChannelId IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE ChannelId IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'Amount' AS column_name, CAST(count(*) FILTER (WHERE Amount IS NULL OR isnan(Amount)) AS BIGINT) AS null_count, count(*) FILTER (WHERE Amount IS NULL OR isnan(Amount)) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'Value' AS column_name, CAST(count(*) FILTER (WHERE Value IS NULL OR isnan(Value)) AS BIGINT) AS null_count, count(*) FILTER (WHERE Value IS NULL OR isnan(Value)) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'TransactionStartTime' AS column_name, CAST(count(*) FILTER (WHERE TransactionStartTime IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE TransactionStartTime IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'PricingStrategy' AS column_name, CAST(count(*) FILTER (WHERE PricingStrategy IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE PricingStrategy IS NULL) / count(*) AS null_share FROM txn_raw UNION ALL SELECT 'FraudResult' AS column_name, CAST(count(*) FILTER (WHERE FraudResult IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE FraudResult IS NULL) / count(*) AS null_share FROM txn_raw
