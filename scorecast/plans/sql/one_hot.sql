-- 0/1 indicators of the product category, one per sorted training category.
WITH cats AS (SELECT list_sort(list(DISTINCT ProductCategory)) AS c FROM txn_raw WHERE ProductCategory IS NOT NULL)
SELECT TransactionId, ProductCategory,
       list_transform(cats.c, lambda x: CAST(CASE WHEN x = ProductCategory THEN 1 ELSE 0 END AS INT)) AS indicators
FROM txn_raw, cats
