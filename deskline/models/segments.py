"""Caller segmentation by call frequency, abandonment rate and talk time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from deskline.workspace import materialize

_FEATURE_EXPRS = ("ln(calls)", "abandoned_share", "log1p(mean_talk_seconds)")


def segment_callers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` to each caller profile using k-means on the three standardised features.

    Most callers call once or twice and many have identical features, so the model is fitted on the
    distinct points, each weighted by its caller count.
    """
    profiles = materialize(profiles)
    feature_stats = profiles.selectExpr(
        *[
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in _FEATURE_EXPRS
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", lit(0))

    standardised = [
        (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats, strict=True)
    ]
    scaled_profiles = profiles.withColumn("point", array(*standardised))
    features = array_to_vector(col("point"))
    points = materialize(scaled_profiles.groupBy("point").count()).withColumn(
        "features", features
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", predictionCol="segment", tol=0.01
    ).fit(points)
    return model.transform(scaled_profiles.withColumn("features", features)).drop(
        "point", "features"
    )
