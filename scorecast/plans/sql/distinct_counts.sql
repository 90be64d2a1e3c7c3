-- Exact distinct non-null values per column.
SELECT 'TransactionId' AS column_name, CAST(count(DISTINCT TransactionId) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'CustomerId' AS column_name, CAST(count(DISTINCT CustomerId) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'CurrencyCode' AS column_name, CAST(count(DISTINCT CurrencyCode) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'CountryCode' AS column_name, CAST(count(DISTINCT CountryCode) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'ProviderId' AS column_name, CAST(count(DISTINCT ProviderId) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'ProductId' AS column_name, CAST(count(DISTINCT ProductId) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'ProductCategory' AS column_name, CAST(count(DISTINCT ProductCategory) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'ChannelId' AS column_name, CAST(count(DISTINCT ChannelId) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'Amount' AS column_name, CAST(count(DISTINCT Amount) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'Value' AS column_name, CAST(count(DISTINCT Value) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'TransactionStartTime' AS column_name, CAST(count(DISTINCT TransactionStartTime) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'PricingStrategy' AS column_name, CAST(count(DISTINCT PricingStrategy) AS BIGINT) AS distinct_values FROM txn_raw UNION ALL SELECT 'FraudResult' AS column_name, CAST(count(DISTINCT FraudResult) AS BIGINT) AS distinct_values FROM txn_raw
