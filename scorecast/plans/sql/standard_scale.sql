-- Amount and Value standardized by mean and population deviation.
WITH s AS (
  SELECT avg(Amount) AS ma, coalesce(nullif(stddev_pop(Amount), 0), 1) AS sa,
         avg(Value) AS mv, coalesce(nullif(stddev_pop(Value), 0), 1) AS sv FROM txn_raw
)
SELECT TransactionId, (Amount - ma) / sa AS Amount, (Value - mv) / sv AS Value FROM txn_raw, s
