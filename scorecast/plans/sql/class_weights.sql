-- Balanced class weights of the per-customer fraud label.
WITH c AS (SELECT CustomerId, max(FraudResult) AS label FROM txn_raw WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
n AS (SELECT count(*) AS total FROM c)
SELECT CAST(label AS INT) AS label, CAST(count(*) AS BIGINT) AS n, any_value(total) / (2.0 * count(*)) AS weight
FROM c, n GROUP BY label
