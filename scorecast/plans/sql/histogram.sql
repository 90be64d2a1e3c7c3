-- Thirty equal-width bins of the amount.
WITH r AS (
  SELECT CASE WHEN min(Amount) = max(Amount) THEN min(Amount) - 0.5 ELSE min(Amount) END AS lo,
         CASE WHEN min(Amount) = max(Amount) THEN max(Amount) + 0.5 ELSE max(Amount) END AS hi
  FROM txn_raw
), w AS (SELECT lo, hi, (hi - lo) / 30 AS width FROM r),
counts AS (
  SELECT CAST(least(floor((Amount - lo) / width) + 1, 30) AS INT) AS bin, count(*) AS n
  FROM txn_raw, w WHERE Amount IS NOT NULL GROUP BY ALL
)
SELECT CAST(b AS INT) AS bin, lo + (b - 1) * width AS lower, lo + b * width AS upper,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM w, range(1, 31) g(b) LEFT JOIN counts ON counts.bin = b
ORDER BY bin
