"""Cluster customers by recency, frequency and monetary value, alongside the rule-based segments."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.models.training import fit_kmeans
from tillmart.operators.rfm import rfm_customers
from tillmart.scale.staging import materialize

METRICS = ("recency_days", "frequency", "monetary")


def customer_clusters(clean: DataFrame, k: int = 5) -> DataFrame:
    """Return the k-means cluster and centroid distance of each customer with a dated purchase.

    Metrics are log-transformed and standardized so that a few very large accounts do not each get
    their own cluster. Clusters are numbered from 1 in descending order of mean spend.
    """
    customers = materialize(
        rfm_customers(clean).filter(F.col("recency_days").isNotNull())
    )
    points = customers.withColumn("point", _standardize_metrics(customers))
    assigned = materialize(_assign_clusters(points, k))
    dims = range(len(METRICS))
    by_spend = Window.orderBy(F.desc("mean_spend"), "centre")
    clusters = (
        assigned.groupBy("cluster")
        .agg(
            F.avg("monetary").alias("mean_spend"),
            F.array(*[F.avg(F.col("point")[dim]) for dim in dims]).alias("centre"),
        )
        .withColumn("cluster_id", F.row_number().over(by_spend))
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "customer_id", "customer_segment", "cluster_id", distance.alias("distance")
    )


def _standardize_metrics(customers: DataFrame) -> Column:
    """Return the z-scores of the log-transformed metrics, using 0 for any constant metric."""
    logs = [F.log1p(metric) for metric in METRICS]
    stddevs = [F.when(F.min(log) < F.max(log), F.stddev_pop(log)) for log in logs]
    moments = customers.agg(
        *[F.struct(F.avg(log), sd) for log, sd in zip(logs, stddevs)]
    ).first()
    z_scores = [
        (log - mean) / sd if sd else F.lit(0.0)
        for log, (mean, sd) in zip(logs, moments)
    ]
    return F.array(*z_scores)


def _assign_clusters(points: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster`` key. With at most ``k`` distinct points, each is its own cluster."""
    if points.select("point").distinct().limit(k + 1).count() <= k:
        return points.withColumn("cluster", F.col("point"))
    vectors = points.withColumn("features", array_to_vector("point"))
    model = fit_kmeans(vectors, "customer_id", k, maxIter=50, tol=0.01)
    return model.setPredictionCol("cluster").transform(vectors).drop("features")
