-- The seven categories with nulls filled by their most frequent value.
WITH modes AS (
SELECT
  (SELECT arg_min(v, (-n, v)) FROM (SELECT CurrencyCode AS v, count(*) AS n FROM txn_raw WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode)) AS m_CurrencyCode,
  (SELECT arg_min(v, (-n, v)) FROM (SELECT CountryCode AS v, count(*) AS n FROM txn_raw WHERE CountryCode IS NOT NULL GROUP BY CountryCode)) AS m_CountryCode,
  (SELECT arg_min(v, (-n, v)) FROM (SELECT ProductCategory AS v, count(*) AS n FROM txn_raw WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory)) AS m_ProductCategory,
  (SELECT arg_min(v, (-n, v)) FROM (SELECT PricingStrategy AS v, count(*) AS n FROM txn_raw WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy)) AS m_PricingStrategy,
  (SELECT arg_min(v, (-n, v)) FROM (SELECT ChannelId AS v, count(*) AS n FROM txn_raw WHERE ChannelId IS NOT NULL GROUP BY ChannelId)) AS m_ChannelId,
  (SELECT arg_min(v, (-n, v)) FROM (SELECT ProviderId AS v, count(*) AS n FROM txn_raw WHERE ProviderId IS NOT NULL GROUP BY ProviderId)) AS m_ProviderId,
  (SELECT arg_min(v, (-n, v)) FROM (SELECT ProductId AS v, count(*) AS n FROM txn_raw WHERE ProductId IS NOT NULL GROUP BY ProductId)) AS m_ProductId
)
SELECT TransactionId, coalesce(CurrencyCode, m_CurrencyCode) AS CurrencyCode, coalesce(CountryCode, m_CountryCode) AS CountryCode, coalesce(ProductCategory, m_ProductCategory) AS ProductCategory, coalesce(PricingStrategy, m_PricingStrategy) AS PricingStrategy, coalesce(ChannelId, m_ChannelId) AS ChannelId, coalesce(ProviderId, m_ProviderId) AS ProviderId, coalesce(ProductId, m_ProductId) AS ProductId
FROM txn_raw, modes
