"""Customer segmentation using k-means on recency, frequency and spending (RFM)."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    struct,
    var_pop,
)

from bankmart.sources import files

Point = Sequence[float]

_FEATURES = ("recency", "frequency", "spending")

# Centroids have converged once they move by less than this many standard deviations.
_TOLERANCE = 0.005

# Variance below this threshold is treated as floating-point error.
_ZERO_SPREAD_THRESHOLD = 1e-20


def _unscaled_features() -> list[Column]:
    """Return the feature expressions, log-transforming the long-tailed counts and totals."""
    return [
        col("recency_days"),
        log("transaction_count"),
        log1p(greatest("total_amount", lit(0.0))),
    ]


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and the segment centroids in the scaled feature space.

    Subtracting a feature's mean and multiplying by its factor standardizes it (mean 0, variance 1).
    """

    means: Point
    factors: Point
    centres: Sequence[Point]

    def point(self) -> list[Column]:
        scaling = zip(_unscaled_features(), self.means, self.factors)
        return [(feature - mean) * factor for feature, mean, factor in scaling]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add ``segment``, the nearest centroid's index, to ``compute_rfm_metrics`` output."""
        return rfm_df.withColumn(
            "segment", _nearest_centre(self.point(), self.centres)["segment"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**files.read_json(spark, path))


def fit_segments(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> Segmentation:
    """Fit ``num_segments`` clusters, or one per distinct feature vector if there are fewer.

    ``rfm_df`` is scanned many times, so it should be checkpointed.
    """
    features = _unscaled_features()
    customer_count, means, variances = rfm_df.agg(
        count("*"), array(*map(avg, features)), array(*map(var_pop, features))
    ).first()
    if not customer_count:
        origin = [0.0] * len(_FEATURES)
        return Segmentation(origin, origin, [origin])

    factors = [
        1 / math.sqrt(variance) if variance > _ZERO_SPREAD_THRESHOLD else 0.0
        for variance in variances
    ]
    scaled_df = rfm_df.select(*Segmentation(means, factors, []).point()).toDF(
        *_FEATURES
    )
    kmeans = KMeans(k=num_segments, seed=seed, tol=_TOLERANCE, maxIter=100)
    model = kmeans.fit(
        scaled_df.select(array_to_vector(array(*_FEATURES)).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return Segmentation(
        means, factors, _fill_empty_segments(scaled_df, centroids, num_segments)
    )


def _nearest_centre(features: Sequence[Column], centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    min_distance = array_min(distances)
    segment = array_position(distances, min_distance) - 1
    return struct(min_distance.alias("distance"), segment.alias("segment"))


def _fill_empty_segments(
    scaled_df: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Iterate until all clusters are non-empty and converged; k-means guarantees neither.

    One pass is usually enough. An empty cluster is reseeded at the point farthest from its
    assigned centroid.
    """
    features = [col(name) for name in _FEATURES]
    while True:
        nearest = _nearest_centre(features, centroids)
        clusters = (
            scaled_df.groupBy(nearest["segment"].alias("segment"))
            .agg(
                array(*map(avg, features)).alias("mean"),
                sum(map(var_pop, features)).alias("spread"),
                F.max(array(nearest["distance"], *features)).alias("worst_fit"),
            )
            .collect()
        )
        means = sorted(cluster.mean for cluster in clusters)
        farthest_points = [
            cluster.worst_fit
            for cluster in clusters
            if cluster.spread > _ZERO_SPREAD_THRESHOLD
        ]
        if len(clusters) < num_segments and farthest_points:
            centroids = [*means, max(farthest_points)[1:]]
        elif any(
            math.dist(c.mean, centroids[c.segment]) > 2 * _TOLERANCE for c in clusters
        ):
            centroids = means
        else:
            return sorted(centroids[cluster.segment] for cluster in clusters)
