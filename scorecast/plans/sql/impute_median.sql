-- Amount and Value with nulls filled by their medians.
SELECT TransactionId,
       coalesce(Amount, (SELECT median(Amount) FROM txn_raw)) AS Amount,
       coalesce(Value, (SELECT median(Value) FROM txn_raw)) AS Value
FROM txn_raw
