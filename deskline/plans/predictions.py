"""Jobs that train models on historical data and score newer data."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskline.calls.callers import build_caller_profiles
from deskline.calls.centre import CallCentre
from deskline.functions.clock import start_of_day, date_to_seconds
from deskline.models import (
    abandonment,
    forecast,
    segments,
    slow_close,
    themes,
    ticket_class,
)
from deskline.settings import DEFAULT_AS_OF
from deskline.tickets.desk import Desk, filter_opened_before
from deskline.workspace import materialize, resolve_output_dir

DEFAULT_SCORE_FROM = DEFAULT_AS_OF.replace(day=1)


def _save_model(
    spark: SparkSession, model: PipelineModel, output_dir: str | None, name: str
) -> None:
    model.write().overwrite().save(
        f"{resolve_output_dir(spark, output_dir)}/models/{name}"
    )


def load_model(output_dir: str, name: str) -> PipelineModel:
    """Load a saved model for scoring new data. ``name`` is 'ticket_class', 'slow_close' or 'abandonment'."""
    return PipelineModel.load(f"{output_dir}/models/{name}")


def ticket_class_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = DEFAULT_SCORE_FROM,
) -> DataFrame:
    """Train a text classifier on labelled tickets opened before ``score_from`` and classify all other tickets."""
    desk = Desk.open(spark, data_dir)
    tickets = desk.with_class(desk.tickets)
    is_train = (col("opendate") < start_of_day(score_from)) & (
        col("categoria") != desk.rules.unclassified
    )
    model = ticket_class.fit(tickets.filter(is_train))
    _save_model(spark, model, output_dir, "ticket_class")
    return ticket_class.predict_ticket_class(
        tickets.filter(~is_train.eqNullSafe(True)), model
    )


def ticket_slow_close_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    score_from: date = DEFAULT_SCORE_FROM,
) -> DataFrame:
    """Score the risk that each ticket opened since ``score_from`` is not closed within three days.

    The training data ends three days before ``score_from`` to avoid leaking labels not yet known on that date.
    """
    desk = Desk.open(spark, data_dir)
    model = slow_close.fit(
        filter_opened_before(desk.tickets, score_from - timedelta(3)), desk
    )
    _save_model(spark, model, output_dir, "slow_close")
    return slow_close.score(
        desk.tickets.filter(col("opendate") >= start_of_day(score_from)),
        desk,
        model,
        as_of,
    )


def call_abandonment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = DEFAULT_SCORE_FROM,
) -> DataFrame:
    """Score the abandonment risk of each call offered to an agent since ``score_from``."""
    offers = abandonment.build_call_offers(CallCentre.open(spark, data_dir))
    is_train = col("offered_second") < date_to_seconds(score_from)
    model = abandonment.fit(offers.filter(is_train))
    _save_model(spark, model, output_dir, "abandonment")
    return abandonment.score(offers.filter(~is_train), model)


def call_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 11),
    days: int = 14,
    weeks_of_history: int = 15,
) -> DataFrame:
    """Forecast hourly IVR call volume for ``days`` days starting at ``first_day``, for shift planning."""
    ivr = CallCentre.open(spark, data_dir, with_roster=False).ivr
    return forecast.forecast_hourly_calls(ivr, first_day, days, weeks_of_history)


def caller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster inbound callers into five segments by call frequency, abandonment and talk time."""
    return segments.segment_callers(
        build_caller_profiles(CallCentre.open(spark, data_dir).inbound)
    )


def unclassified_ticket_topics(
    spark: SparkSession,
    data_dir: str,
    min_tickets: int = themes.MIN_TICKETS,
    min_share: float = themes.MIN_SHARE,
    min_lift: float = themes.MIN_LIFT,
    min_confidence: float = themes.MIN_CONFIDENCE,
) -> DataFrame:
    """Find recurring themes in unclassified tickets and propose a category or rule for each.

    A theme must meet both support thresholds, ``min_tickets`` and ``min_share``, among unclassified tickets.
    It must also have a lift of at least ``min_lift`` over the other tickets, or predict a single class with
    at least ``min_confidence``.
    """
    desk = Desk.open(spark, data_dir)
    phrase_counts = themes.count_phrases(
        desk.with_class(desk.tickets), desk.rules.unclassified
    )
    return themes.propose_themes(
        materialize(phrase_counts), min_tickets, min_share, min_lift, min_confidence
    )
