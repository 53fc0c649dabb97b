"""Buyer segmentation using k-means on RFM metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.shoppers import compute_rfm_metrics
from tillroll.runtime import checkpoint_and_measure

RFM_COLUMNS = ("recency_days", "orders", "spend")

# Below this standard deviation, a feature is constant apart from floating-point noise.
_MIN_STDDEV = 1e-9


def buyer_segments(
    events: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's recency, orders and spend with a zero-based k-means ``segment``.

    The metrics are long-tailed, so they are log-transformed and scaled to unit variance before clustering.
    """
    log_cols = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    }
    rfm = checkpoint_and_measure(
        compute_rfm_metrics(events),
        **{name: F.stddev_pop(col) for name, col in log_cols.items()},
    )
    scaled = {
        f"scaled_{name}": log_cols[name] / stddev
        for name, stddev in rfm.totals.items()
        if (stddev or 0) > _MIN_STDDEV
    }
    if not scaled:
        return rfm.frame.withColumn("segment", F.lit(0))
    features = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        rfm.frame.withColumns(scaled)
    )
    model = KMeans(
        k=num_segments, maxIter=100, tol=0.005, seed=seed, predictionCol="segment"
    ).fit(features)
    return model.transform(features).select(*rfm.frame.columns, "segment")
