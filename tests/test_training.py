"""Tests for the shared model training utilities."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tillmart.models.training import fit_kmeans


def test_kmeans_evaluates_input_once_across_restarts(spark):
    rows_read = spark.sparkContext.accumulator(0)
    features_udf = F.udf(
        lambda row_id: rows_read.add(1) or [float(row_id % 2)], "array<double>"
    )
    features_df = spark.range(20).withColumn(
        "features", array_to_vector(features_udf("id"))
    )
    model = fit_kmeans(features_df, "id", k=2)
    assert sorted(centroid[0] for centroid in model.clusterCenters()) == [0, 1]
    assert rows_read.value == 20
