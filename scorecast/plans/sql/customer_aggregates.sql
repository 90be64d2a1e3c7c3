-- Sum, mean, non-null count and sample deviation of amounts per customer.
SELECT CustomerId,
       CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_txn_amount,
       CAST(avg(Amount) AS DOUBLE) AS avg_txn_amount,
       CAST(count(Amount) AS BIGINT) AS count_txn,
       CAST(coalesce(stddev_samp(Amount), 0) AS DOUBLE) AS std_txn_amount
FROM txn_raw WHERE CustomerId IS NOT NULL GROUP BY CustomerId
