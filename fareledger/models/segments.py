"""K-means customer segmentation on recency, frequency and ticket volume."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, lit, log1p, stddev_pop

from fareledger.operators.value import VALUE_MEASURES, compute_customer_value
from fareledger.sources.scratch import materialize

_MAX_STARTS = 20


def _standardised_features(customers: DataFrame) -> Column:
    """Build a vector of log measures scaled to mean 0 and variance 1. Constant ones become 0."""
    log_cols = [log1p(name) for name in VALUE_MEASURES]
    moments = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    scaled = (
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    )
    return array_to_vector(array(*scaled))


def _fit_kmeans(
    points: DataFrame, num_segments: int, required_clusters: int
) -> KMeansModel:
    """Fit K-means, retrying with new seeds until ``required_clusters`` clusters are non-empty.

    Initialisation can produce too few clusters when there are very few points.
    """
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_segments,
            featuresCol="point",
            weightCol="count",
            initMode="random" if seed else "k-means||",
            maxIter=100,
            tol=0.01,
            seed=seed,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == required_clusters:
            return model
    raise RuntimeError(f"K-means left a segment empty in each of {_MAX_STARTS} starts.")


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Assign every customer with a purchase to a segment, numbered by ascending frequency.

    K-means runs on the distinct points, weighted by customer count. The measures are small
    integers, so the number of points stays low regardless of the number of customers.
    """
    customers = materialize(compute_customer_value(sales, as_of), "customer-value")
    features = _standardised_features(customers)
    value_counts = customers.groupBy(*VALUE_MEASURES).count()
    points = materialize(
        value_counts.select(features.alias("point"), "count"), "points"
    )
    required_clusters = min(num_segments, points.count())
    if required_clusters < 2:
        return customers.withColumn("segment", lit(1))
    model = _fit_kmeans(points, num_segments, required_clusters)
    frequencies = [
        centre[VALUE_MEASURES.index("purchases")] for centre in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(frequencies)), key=frequencies.__getitem__)
    segment = array_position(lit(cluster_order), F.col("prediction")).cast("int")
    predictions = model.transform(customers.withColumn("point", features))
    return predictions.select(*customers.columns, segment.alias("segment"))
