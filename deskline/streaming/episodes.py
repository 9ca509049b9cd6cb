"""Incremental sessionization of each caller's redials into contact episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from deskline.calls.centre import CallCentre
from deskline.functions.clock import DAY, MINUTE, seconds_to_timestamp, floor_div
from deskline.operators.intervals import merge_intervals
from deskline.operators.joins import SemiJoinFilter, union_by_name
from deskline.streaming.job import (
    StreamJob,
    resolve_changelog,
    is_batch_committed,
    append_changelog,
)

MAX_EPISODE_GAP = 30 * MINUTE

_COUNT_COLUMNS = ("n_attempts", "n_answered")
# Dedicated partition for the few episodes too long for one period, such as those from a switchboard.
_LONG_EPISODE_PARTITION = -(2**31)


class CallerEpisodes(StreamJob):
    """Maintains a table of episodes: runs of a caller's inbound attempts at most ``MAX_EPISODE_GAP`` apart.

    Episodes are partitioned by start period, with long ones in a dedicated partition. A late attempt can
    therefore only extend or merge episodes in its own period, the adjacent ones or that partition. Each
    micro-batch merges the episodes of its own callers and writes only those that changed.
    """

    def __init__(self, spark: SparkSession, root: str, roster: DataFrame, **options):
        super().__init__(spark, root, **options)
        self.roster = roster
        common_ddl = "n_attempts long, n_answered long, period long"
        self.attempts = self.table(
            "attempts",
            "period",
            f"numero string, second long, batch_id int, {common_ddl}",
        )
        self.episodes = self.table(
            "episodes",
            "period",
            f"numero string, start long, end long, {common_ddl}, sign long",
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        call_second = col("call_second")
        return CallCentre(source_df, self.roster, self.rules).inbound.select(
            col("number").alias("numero"),
            call_second.alias("second"),
            "answered",
            self.period_of(call_second),
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        periods = self.attempts.partitions_of(batch_df)
        if not is_batch_committed(self.attempts, batch_id):
            updates_df = _get_attempt_updates(batch_df, self.attempts.read(periods))
            self.attempts.append(
                updates_df.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
            )
        if not is_batch_committed(self.episodes, batch_id):
            updates_df = self.attempts.read(periods).filter(col("batch_id") == batch_id)
            partitions = {
                _LONG_EPISODE_PARTITION,
                *[period + offset for period in periods for offset in (-1, 0, 1)],
            }
            before_df = resolve_changelog(
                SemiJoinFilter(updates_df, ["numero"]).select_from(
                    self.episodes.read(partitions)
                )
            )
            append_changelog(
                self.episodes, before_df, self._merged(before_df, updates_df), batch_id
            )

    def result(self) -> DataFrame:
        first_at = seconds_to_timestamp(col("start"))
        last_at = seconds_to_timestamp(col("end"))
        return resolve_changelog(self.episodes.read()).select(
            "numero",
            first_at.alias("first_at"),
            last_at.alias("last_at"),
            *_COUNT_COLUMNS,
        )

    def _merged(self, episodes_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge attempt updates into the existing episodes.

        Merging within each day first limits skew: even the busiest caller is left with under 50 intervals a day.
        """
        start, end = col("start"), col("end")
        attempts_df = updates_df.selectExpr(
            "numero", "second AS start", "second AS end", *_COUNT_COLUMNS
        )
        intervals_df = union_by_name([episodes_df, attempts_df]).withColumn(
            "day", floor_div(start, DAY)
        )
        for keys in (["numero", "day"], ["numero"]):
            intervals_df = merge_intervals(
                intervals_df, keys, MAX_EPISODE_GAP, _COUNT_COLUMNS
            )
        is_long = end - start > self.period_seconds - MAX_EPISODE_GAP
        return intervals_df.withColumn(
            "period",
            when(is_long, _LONG_EPISODE_PARTITION).otherwise(self.period_of(start)),
        )


def _get_attempt_updates(calls_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return count deltas against the existing attempts: a new attempt, a newly answered attempt, or both."""
    return (
        union_by_name([calls_df, existing_df])
        .groupBy("numero", "second", "period")
        .agg(
            expr("1 - coalesce(sum(n_attempts), 0) AS n_attempts"),
            expr(
                "bigint(count_if(answered) > 0 AND count_if(n_answered > 0) = 0) AS n_answered"
            ),
        )
        .filter("n_attempts + n_answered > 0")
    )
