"""Streaming join of IVR menu legs to the agent legs that follow them, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
)

from deskline.calls.agents import with_roster_counts
from deskline.calls.legs import (
    CALL_ID,
    CONNECT,
    DISCONNECT,
    ORIGINATION,
    clean_records,
    filter_identified_legs,
)
from deskline.functions.calls import is_menu_device
from deskline.functions.clock import MINUTE, seconds_to_timestamp, floor_div
from deskline.operators.joins import SemiJoinFilter, except_distinct
from deskline.settings import CallRules
from deskline.streaming.job import StreamJob, append_batch, is_batch_committed

MAX_HANDOFF_GAP = MINUTE

_CALL_KEY_SCHEMA = "cluster_id string, manager_id string, call_id string"
_AGENT_SCHEMA = "agent_device string, connected boolean"


class MenuHandoffs(StreamJob):
    """Appends each menu-to-agent pair exactly once, as soon as both legs have arrived.

    Legs are stored as deduplicated events: the end of a menu leg (null ``agent_device``) or the start of an
    agent leg. A pair is emitted by the micro-batch in which its second event arrives.
    """

    def __init__(self, spark: SparkSession, root: str, roster: DataFrame, **options):
        super().__init__(spark, root, **options)
        self.roster = roster
        self.events = self.table(
            "events",
            "period",
            f"{_CALL_KEY_SCHEMA}, epoch long, {_AGENT_SCHEMA}, batch_id int, period long",
        )
        self.pairs = self.table(
            "pairs",
            "lot",
            f"{_CALL_KEY_SCHEMA}, menu_end timestamp_ntz, gap_seconds long, {_AGENT_SCHEMA}, lot int",
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        legs_df = with_roster_counts(
            filter_identified_legs(clean_records(source_df)),
            self.roster,
            "destdevicename",
        )
        is_menu_end = is_menu_device(col("destdevicename"), self.rules) & (
            col(DISCONNECT) > 0
        )
        events_expr = f"""stack(2,
            ends_menu, {DISCONNECT}, NULL, NULL,
            destdevicename_listings > 0, {ORIGINATION}, destdevicename, {CONNECT} > 0
        ) AS (happened, epoch, agent_device, connected)"""
        return (
            legs_df.withColumn("ends_menu", is_menu_end)
            .selectExpr(*CALL_ID, events_expr)
            .filter("happened")
            .select(
                *CALL_ID,
                "epoch",
                "agent_device",
                "connected",
                self.period_of(col("epoch")),
            )
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        periods = self.events.partitions_of(batch_df)
        if not is_batch_committed(self.events, batch_id):
            new_events_df = except_distinct(batch_df, self.events.read(periods))
            self.events.append(
                new_events_df.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
            )
        candidates_df = self.events.read(
            period + offset for period in periods for offset in (-1, 0, 1)
        )
        append_batch(
            self.pairs, _find_new_pairs(candidates_df, batch_id, self.rules), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read().select(
            *CALL_ID, "menu_end", "agent_device", "gap_seconds", "connected"
        )


def _find_new_pairs(events_df: DataFrame, batch_id: int, rules: CallRules) -> DataFrame:
    """Return the menu-to-agent pairs completed by this batch.

    The join key is the call id plus a one-minute bucket, which limits skew from call ids with many legs.
    Only events in or adjacent to a bucket with a new event for the same call are joined.
    """
    bucket = floor_div(col("epoch"), MAX_HANDOFF_GAP)
    new_events_df = events_df.filter(col("batch_id") == batch_id).withColumn(
        "slot", explode(sequence(bucket - 1, bucket + 1))
    )
    events_df = SemiJoinFilter(new_events_df, [*CALL_ID, "slot"]).select_from(
        events_df.withColumn("slot", bucket)
    )
    menu_ends_df = events_df.filter(isnull("agent_device")).select(
        *CALL_ID,
        col("epoch").alias("menu_epoch"),
        col("batch_id").alias("menu_batch"),
        explode(array(bucket, bucket + 1)).alias("slot"),
    )
    agent_starts_df = events_df.filter(isnotnull("agent_device"))
    menu_end = seconds_to_timestamp(col("menu_epoch") + rules.utc_offset_seconds)
    return (
        menu_ends_df.join(agent_starts_df, ["slot", *CALL_ID])
        .withColumn("gap_seconds", col("epoch") - col("menu_epoch"))
        .filter(
            col("gap_seconds").between(0, MAX_HANDOFF_GAP)
            & (greatest("menu_batch", "batch_id") == batch_id)
        )
        .select(
            *CALL_ID,
            menu_end.alias("menu_end"),
            "gap_seconds",
            "agent_device",
            "connected",
        )
    )
