-- Each column's position, type, non-null count and kind.
SELECT 1 AS position, 'TransactionId' AS column_name, 'string' AS data_type, CAST(count(TransactionId) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 2 AS position, 'CustomerId' AS column_name, 'string' AS data_type, CAST(count(CustomerId) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 3 AS position, 'CurrencyCode' AS column_name, 'string' AS data_type, CAST(count(CurrencyCode) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 4 AS position, 'CountryCode' AS column_name, 'string' AS data_type, CAST(count(CountryCode) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 5 AS position, 'ProviderId' AS column_name, 'string' AS data_type, CAST(count(ProviderId) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 6 AS position, 'ProductId' AS column_name, 'string' AS data_type, CAST(count(ProductId) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 7 AS position, 'ProductCategory' AS column_name, 'string' AS data_type, CAST(count(ProductCategory) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 8 AS position, 'ChannelId' AS column_name, 'string' AS data_type, CAST(count(ChannelId) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 9 AS position, 'Amount' AS column_name, 'double' AS data_type, CAST(count(Amount) AS BIGINT) AS non_null, 'numeric' AS kind FROM txn_raw UNION ALL SELECT 10 AS position, 'Value' AS column_name, 'double' AS data_type, CAST(count(Value) AS BIGINT) AS non_null, 'numeric' AS kind FROM txn_raw UNION ALL SELECT 11 AS position, 'TransactionStartTime' AS column_name, 'string' AS data_type, CAST(count(TransactionStartTime) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 12 AS position, 'PricingStrategy' AS column_name, 'string' AS data_type, CAST(count(PricingStrategy) AS BIGINT) AS non_null, 'text' AS kind FROM txn_raw UNION ALL SELECT 13 AS position, 'FraudResult' AS column_name, 'int' AS data_type, CAST(count(FraudResult) AS BIGINT) AS non_null, 'numeric' AS kind FROM txn_raw
