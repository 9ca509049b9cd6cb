"""Predict the risk that a call goes unanswered, at the moment an agent's phone starts ringing."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskline.calls.agents import filter_by_agent_device
from deskline.calls.centre import CallCentre
from deskline.calls.legs import CONNECT, ORIGINATION
from deskline.functions.calls import is_outside_number
from deskline.functions.clock import (
    seconds_to_date,
    hour_of_day,
    iso_weekday,
    seconds_to_timestamp,
)
from deskline.models.risk import fit_risk_model, with_risk_score

FEATURE_COLUMNS = ("destdevicename", "weekday", "hour_of_day", "in_office_hours")

# Night hours have too few calls to learn individually, so they also share an office-hours feature.
_OFFICE_HOURS = (8, 17)


def build_call_offers(centre: CallCentre) -> DataFrame:
    """One row per outside caller, agent device and ``offered_second``; ``missed`` if it never connected."""
    is_external = is_outside_number(col("callingpartynumber"), centre.rules)
    legs = centre.legs.filter((col(ORIGINATION) > 0) & is_external)
    offered_second = (col(ORIGINATION) + centre.rules.utc_offset_seconds).alias(
        "offered_second"
    )
    return (
        filter_by_agent_device(legs, centre.roster, "destdevicename")
        .groupBy("callingpartynumber", "destdevicename", offered_second)
        .agg((F.max(CONNECT) == 0).alias("missed"))
    )


def _with_features(offers: DataFrame) -> DataFrame:
    hour = hour_of_day(col("offered_second"))
    weekday = iso_weekday(seconds_to_date(col("offered_second")))
    return offers.withColumns(
        {
            "weekday": weekday,
            "hour_of_day": hour,
            "in_office_hours": hour.between(*_OFFICE_HOURS),
        }
    )


def fit(offers: DataFrame) -> PipelineModel:
    return fit_risk_model(_with_features(offers), FEATURE_COLUMNS, "missed")


def score(offers: DataFrame, model: PipelineModel) -> DataFrame:
    offered_at = seconds_to_timestamp(col("offered_second")).alias("offered_at")
    scored = with_risk_score(_with_features(offers), model)
    return scored.select(
        "callingpartynumber", "destdevicename", offered_at, "missed", "risk"
    )
