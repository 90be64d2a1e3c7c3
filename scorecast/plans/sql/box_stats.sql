-- Box-plot statistics of Amount and Value.
SELECT 'Amount' AS column_name, q1, med AS median, q3,
       (SELECT min(Amount) FROM txn_raw WHERE Amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(Amount) FROM txn_raw WHERE Amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM txn_raw WHERE Amount < q1 - 1.5 * (q3 - q1) OR Amount > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.5) AS med, quantile_cont(Amount, 0.75) AS q3 FROM txn_raw) UNION ALL SELECT 'Value' AS column_name, q1, med AS median, q3,
       (SELECT min(Value) FROM txn_raw WHERE Value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(Value) FROM txn_raw WHERE Value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM txn_raw WHERE Value < q1 - 1.5 * (q3 - q1) OR Value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(Value, 0.25) AS q1, quantile_cont(Value, 0.5) AS med, quantile_cont(Value, 0.75) AS q3 FROM txn_raw)
