"""Predict the risk that a newly opened ticket will not be closed within three days."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from deskline.functions.clock import start_of_day
from deskline.models.risk import fit_risk_model, with_risk_score
from deskline.tickets.desk import Desk

# None of these features change after a ticket is opened.
FEATURE_COLUMNS = ("categoria", "priority", "requesttypes_id", "entities_id")

_DEADLINE_EXPR = "opendate + INTERVAL 72 HOURS"


def is_slow() -> Column:
    return expr(f"closedate IS NULL OR closedate > {_DEADLINE_EXPR}")


def fit(tickets: DataFrame, desk: Desk) -> PipelineModel:
    """Train on ``tickets``, which must be old enough for their labels to be final."""
    return fit_risk_model(
        desk.with_class(tickets).withColumn("is_slow", is_slow()),
        FEATURE_COLUMNS,
        "is_slow",
    )


def score(
    tickets: DataFrame, desk: Desk, model: PipelineModel, as_of: date
) -> DataFrame:
    """Return each ticket's ``risk`` and ``is_slow`` label, which is null unless its deadline precedes ``as_of``."""
    label = when(expr(_DEADLINE_EXPR) < start_of_day(as_of), is_slow()).alias("is_slow")
    return with_risk_score(
        desk.with_class(tickets).select("id", label, *FEATURE_COLUMNS), model
    ).drop(*FEATURE_COLUMNS)
