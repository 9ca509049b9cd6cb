"""Risk scoring from categorical features, shared by the ticket and call models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskline.operators.joins import union_by_name
from deskline.sources.tables import create_local_df
from deskline.workspace import materialize

_NUM_HASH_FEATURES = 1 << 14


def fit_risk_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label_col`` on ``feature_cols``.

    Identical examples are aggregated into one weighted row, which gives the same fit with cheaper
    iterations. Features are hashed, so values unseen in training need no special handling. One
    pseudo-observation per class keeps the model well defined for a new desk with little or no history.
    """
    weighted_df = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    prior_df = create_local_df(
        train_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count long"
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.02, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(union_by_name([weighted_df, prior_df]))
    )


def with_risk_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``risk`` score between 0 and 1. ``df`` must contain the model's feature columns."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )
