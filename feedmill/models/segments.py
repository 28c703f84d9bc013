"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from feedmill.storage.scratch import materialize

FEATURE_COLUMNS = ("recency_days", "purchase_days", "total_spend")


def segment_buyers(
    rfm_metrics: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment``, numbered by ascending spend, to ``compute_rfm_metrics`` output.

    Features are log-transformed and standardised so that a few very large accounts do not form
    their own clusters.
    """
    rfm_metrics = materialize(rfm_metrics)
    single_segment = rfm_metrics.withColumn("segment", lit(0))
    if rfm_metrics.isEmpty():
        return single_segment
    log_features = (
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    )
    features = rfm_metrics.withColumn("logs", array_to_vector(array(*log_features)))
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features").fit(
        features
    )
    if not any(scaler.std):
        return single_segment
    features = scaler.transform(features)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(features)
    centroid_spend = [
        centroid[FEATURE_COLUMNS.index("total_spend")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features).select(
        *rfm_metrics.columns, segment.cast("int").alias("segment")
    )
