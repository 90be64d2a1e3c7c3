-- Frequency of each value of the categorical columns.
SELECT column_name, value, n FROM (SELECT 0 AS pos, 'CurrencyCode' AS column_name, CAST(CurrencyCode AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode UNION ALL SELECT 1 AS pos, 'CountryCode' AS column_name, CAST(CountryCode AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE CountryCode IS NOT NULL GROUP BY CountryCode UNION ALL SELECT 2 AS pos, 'ProviderId' AS column_name, CAST(ProviderId AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE ProviderId IS NOT NULL GROUP BY ProviderId UNION ALL SELECT 3 AS pos, 'ProductId' AS column_name, CAST(ProductId AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE ProductId IS NOT NULL GROUP BY ProductId UNION ALL SELECT 4 AS pos, 'ProductCategory' AS column_name, CAST(ProductCategory AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory UNION ALL SELECT 5 AS pos, 'ChannelId' AS column_name, CAST(ChannelId AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE ChannelId IS NOT NULL GROUP BY ChannelId UNION ALL SELECT 6 AS pos, 'PricingStrategy' AS column_name, CAST(PricingStrategy AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy UNION ALL SELECT 7 AS pos, 'FraudResult' AS column_name, CAST(FraudResult AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM txn_raw WHERE FraudResult IS NOT NULL GROUP BY FraudResult)
ORDER BY pos, n DESC, value
