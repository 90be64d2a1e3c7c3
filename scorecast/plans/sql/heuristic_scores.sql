-- Amount-only risk and loan estimates per transaction.
SELECT TransactionId, Amount,
       CASE WHEN Amount IS NULL THEN 0.01 ELSE least(greatest(0.01 + Amount / 10000.0, 0.0001), 0.99) END AS risk_probability,
       CASE WHEN Amount IS NULL THEN 100.0 ELSE 0.8 * Amount END AS loan_amount,
       CASE WHEN Amount IS NULL THEN 100.0 ELSE 0.8 * Amount END AS loan_duration,
       TRUE AS fallback
FROM txn_raw
