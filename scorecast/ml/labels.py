"""The proxy risk label: k-means on standardized RFM, ranked clusters.

Customers are clustered on standardized recency, frequency and monetary
value (k = min(3, customers), seed 42).  Clusters are renumbered by their
centres so that ids do not depend on partitioning.  The cluster with the
highest mean RFM rank-sum score is flagged (ties to the lowest id); that
picks the *most* engaged customers, as the label has always been defined;
``pick="least_engaged"`` flags the lowest mean instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.ml.stages import PopulationScaler

RFM = ["recency", "frequency", "monetary"]


def rfm_clusters(rfm: DataFrame, k_max: int = 3, seed: int = 42, max_iter: int = 300,
                 customer_col: str = "CustomerId") -> DataFrame:
    """Add ``cluster`` (0..k-1) to customers with a non-null recency; others get null."""
    dated = rfm.where(F.col("recency").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = dated.count()
        if n == 0:
            return rfm.withColumn("cluster", F.lit(None).cast("int"))
        k = min(k_max, n)
        if k == 1:
            labelled = dated.select(customer_col, F.lit(0).alias("cluster"))
        else:
            scaled = PopulationScaler(inputCols=RFM).fit(dated).transform(
                dated.select(customer_col, *[F.col(c).cast("double").alias(c) for c in RFM]))
            vec = VectorAssembler(inputCols=RFM, outputCol="_x").transform(scaled)
            model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_x",
                           predictionCol="_c").fit(vec)
            centres = [list(map(float, c)) for c in model.clusterCenters()]
            order = sorted(range(len(centres)), key=lambda i: centres[i])
            new_id = [0] * len(centres)
            for rank, old in enumerate(order):
                new_id[old] = rank
            mapping = F.array(*[F.lit(i) for i in new_id])
            labelled = model.transform(vec).select(
                customer_col, F.element_at(mapping, F.col("_c") + 1).cast("int").alias("cluster"))
        return rfm.join(labelled, customer_col, "left")
    finally:
        dated.unpersist()


def cluster_risk(scored: DataFrame, pick: str = "most_engaged") -> DataFrame:
    """Per cluster: customers, mean risk score, and whether it is the flagged one."""
    stats = (scored.where(F.col("cluster").isNotNull() & F.col("risk_score").isNotNull())
             .groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"),
                                     F.avg("risk_score").alias("mean_risk_score")))
    sign = 1.0 if pick == "most_engaged" else -1.0
    chosen = stats.select(F.max_by("cluster", F.struct(
        (F.lit(sign) * F.col("mean_risk_score")).alias("m"), (-F.col("cluster")).alias("c"))
    )).scalar()
    return stats.select(F.col("cluster").cast("int"), F.col("customers").cast("long"),
                        "mean_risk_score", (F.col("cluster") == chosen).alias("is_chosen"))


def proxy_label(scored: DataFrame, pick: str = "most_engaged") -> DataFrame:
    """Add ``is_high_risk``: 1 for customers of the flagged cluster, else 0."""
    chosen = cluster_risk(scored, pick).where("is_chosen").select(
        F.max("cluster")).scalar()
    flag = F.when(F.col("cluster").isNotNull() & (F.col("cluster") == chosen), 1).otherwise(0)
    return scored.withColumn("is_high_risk", flag.cast("int"))
