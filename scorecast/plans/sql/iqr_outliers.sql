-- Transactions whose amount lies outside the IQR fences (upper fence from q1).
WITH q AS (SELECT quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.75) AS q3 FROM txn_raw),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q1 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT TransactionId, Amount, lower, upper FROM txn_raw, f WHERE Amount < lower OR Amount > upper
