-- Pearson correlation of each pair of numeric columns.
SELECT 'Amount' AS column_a, 'Amount' AS column_b,
       CASE WHEN regr_count(Amount, Amount) >= 2 AND regr_sxx(Amount, Amount) > 0 AND regr_syy(Amount, Amount) > 0
            THEN least(greatest(regr_sxy(Amount, Amount) / sqrt(regr_sxx(Amount, Amount) * regr_syy(Amount, Amount)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'Amount' AS column_a, 'Value' AS column_b,
       CASE WHEN regr_count(Value, Amount) >= 2 AND regr_sxx(Value, Amount) > 0 AND regr_syy(Value, Amount) > 0
            THEN least(greatest(regr_sxy(Value, Amount) / sqrt(regr_sxx(Value, Amount) * regr_syy(Value, Amount)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'Amount' AS column_a, 'FraudResult' AS column_b,
       CASE WHEN regr_count(FraudResult, Amount) >= 2 AND regr_sxx(FraudResult, Amount) > 0 AND regr_syy(FraudResult, Amount) > 0
            THEN least(greatest(regr_sxy(FraudResult, Amount) / sqrt(regr_sxx(FraudResult, Amount) * regr_syy(FraudResult, Amount)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'Value' AS column_a, 'Amount' AS column_b,
       CASE WHEN regr_count(Amount, Value) >= 2 AND regr_sxx(Amount, Value) > 0 AND regr_syy(Amount, Value) > 0
            THEN least(greatest(regr_sxy(Amount, Value) / sqrt(regr_sxx(Amount, Value) * regr_syy(Amount, Value)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'Value' AS column_a, 'Value' AS column_b,
       CASE WHEN regr_count(Value, Value) >= 2 AND regr_sxx(Value, Value) > 0 AND regr_syy(Value, Value) > 0
            THEN least(greatest(regr_sxy(Value, Value) / sqrt(regr_sxx(Value, Value) * regr_syy(Value, Value)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'Value' AS column_a, 'FraudResult' AS column_b,
       CASE WHEN regr_count(FraudResult, Value) >= 2 AND regr_sxx(FraudResult, Value) > 0 AND regr_syy(FraudResult, Value) > 0
            THEN least(greatest(regr_sxy(FraudResult, Value) / sqrt(regr_sxx(FraudResult, Value) * regr_syy(FraudResult, Value)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'FraudResult' AS column_a, 'Amount' AS column_b,
       CASE WHEN regr_count(Amount, FraudResult) >= 2 AND regr_sxx(Amount, FraudResult) > 0 AND regr_syy(Amount, FraudResult) > 0
            THEN least(greatest(regr_sxy(Amount, FraudResult) / sqrt(regr_sxx(Amount, FraudResult) * regr_syy(Amount, FraudResult)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'FraudResult' AS column_a, 'Value' AS column_b,
       CASE WHEN regr_count(Value, FraudResult) >= 2 AND regr_sxx(Value, FraudResult) > 0 AND regr_syy(Value, FraudResult) > 0
            THEN least(greatest(regr_sxy(Value, FraudResult) / sqrt(regr_sxx(Value, FraudResult) * regr_syy(Value, FraudResult)), -1.0), 1.0) END AS corr
FROM txn_raw UNION ALL SELECT 'FraudResult' AS column_a, 'FraudResult' AS column_b,
       CASE WHEN regr_count(FraudResult, FraudResult) >= 2 AND regr_sxx(FraudResult, FraudResult) > 0 AND regr_syy(FraudResult, FraudResult) > 0
            THEN least(greatest(regr_sxy(FraudResult, FraudResult) / sqrt(regr_sxx(FraudResult, FraudResult) * regr_syy(FraudResult, FraudResult)), -1.0), 1.0) END AS corr
FROM txn_raw
