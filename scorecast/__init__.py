"""scorecast: transaction-based credit scoring on Apache Spark.

The package turns a transaction export into customer features, a proxy risk
label, weight-of-evidence encodings, trained risk and loan models, and credit
scores for batches or streams of scoring requests.  Everything is expressed
with DataFrame / SQL operators so that Catalyst plans it and the work scales
with the cluster.

Layout:

* ``sources``   - readers and writers for exports, request streams and tables
* ``functions`` - Column expressions (time parsing, score card, heuristics)
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, ranks,
  quantiles, weight of evidence, profiling, splits, metrics)
* ``ml``        - pyspark.ml stages and model fitting
* ``plans``     - end-to-end jobs and the runnable table-level queries
* ``streaming`` - Structured Streaming scoring
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
