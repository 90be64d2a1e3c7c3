-- Transactions with a positive amount.
SELECT TransactionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult FROM txn_raw WHERE Amount > 0
