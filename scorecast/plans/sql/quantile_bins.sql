-- Up to ten equal-frequency, right-closed bins of the amount.
WITH e AS (SELECT (SELECT list_sort(list_distinct(quantile_cont(Amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM txn_raw) AS e)
SELECT TransactionId, Amount, CASE WHEN Amount IS NOT NULL AND Amount >= e.e[1] AND Amount <= e.e[len(e.e)] THEN CAST(greatest(len(list_filter(e.e, lambda q: q < Amount)), 1) AS INT) END AS bin
FROM txn_raw, e
