-- Count, mean, deviation, min, exact quartiles and max of numeric columns.
SELECT 'Amount' AS column_name, CAST(count(Amount) AS BIGINT) AS n, avg(Amount) AS mean,
       stddev_samp(Amount) AS std, CAST(min(Amount) AS DOUBLE) AS min_value,
       quantile_cont(Amount, 0.25) AS p25, quantile_cont(Amount, 0.5) AS p50, quantile_cont(Amount, 0.75) AS p75,
       CAST(max(Amount) AS DOUBLE) AS max_value FROM txn_raw UNION ALL SELECT 'Value' AS column_name, CAST(count(Value) AS BIGINT) AS n, avg(Value) AS mean,
       stddev_samp(Value) AS std, CAST(min(Value) AS DOUBLE) AS min_value,
       quantile_cont(Value, 0.25) AS p25, quantile_cont(Value, 0.5) AS p50, quantile_cont(Value, 0.75) AS p75,
       CAST(max(Value) AS DOUBLE) AS max_value FROM txn_raw UNION ALL SELECT 'FraudResult' AS column_name, CAST(count(FraudResult) AS BIGINT) AS n, avg(FraudResult) AS mean,
       stddev_samp(FraudResult) AS std, CAST(min(FraudResult) AS DOUBLE) AS min_value,
       quantile_cont(FraudResult, 0.25) AS p25, quantile_cont(FraudResult, 0.5) AS p50, quantile_cont(FraudResult, 0.75) AS p75,
       CAST(max(FraudResult) AS DOUBLE) AS max_value FROM txn_raw
