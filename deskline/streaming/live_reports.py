"""Streaming jobs that incrementally update the call reports and the wallboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from deskline.calls import legs
from deskline.calls.centre import CallCentre
from deskline.calls.layouts import STANDARD_LAYOUTS, ReportLayout
from deskline.functions.calls import ABANDONED
from deskline.functions.clock import MICROS, timestamp_to_micros, seconds_to_timestamp
from deskline.operators.joins import union_by_name
from deskline.session import overridden
from deskline.sources.tables import empty_table
from deskline.streaming.job import StreamJob, append_batch, is_batch_committed
from deskline.workspace import cached, run_concurrently


class LiveCallReports(StreamJob):
    """Appends to the three call reports and a quarantine table from a single stream of call records."""

    def __init__(self, spark: SparkSession, root: str, roster: DataFrame, **options):
        super().__init__(spark, root, **options)
        self.roster = roster
        self.quarantine = self.table("quarantine", "lot")
        self.reports = {
            layout: self.table(layout.title, "lot") for layout in STANDARD_LAYOUTS
        }

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = legs.split_records_and_quarantine(batch_df)
        call_centre = CallCentre(valid_df, self.roster, self.rules)
        outputs = {
            table: call_centre.report(layout.unsorted())
            for layout, table in self.reports.items()
        }
        outputs[self.quarantine] = rejected_df
        run_concurrently(
            self.spark,
            [partial(append_batch, *output, batch_id) for output in outputs.items()],
        )

    def report(self, layout: ReportLayout) -> DataFrame:
        """Return the rows written so far for one report, in no particular order."""
        if not self.reports[layout].exists:
            return CallCentre(
                empty_table(self.spark, "call_records"), self.roster, self.rules
            ).report(layout)
        return self.reports[layout].read().drop("lot")

    def result(self) -> DataFrame:
        """Return the call count, abandoned count and total talk time per report and date."""
        reports_df = union_by_name(
            layout.by_source(self.report(layout)).withColumn(
                "report", lit(layout.title)
            )
            for layout in self.reports
        )
        return reports_df.groupBy(
            "report", col("datetimeconnect_date").alias("fecha")
        ).agg(
            count("*").alias("calls"),
            count_if(col("tipo_resp") == ABANDONED).alias("abandoned"),
            zeroifnull(F.sum("disconnect_connect_seconds")).alias("talk_seconds"),
        )


class Wallboard(StreamJob):
    """Aggregates IVR traffic over one-hour windows that slide every 15 minutes.

    State grows by at most 96 rows a day regardless of traffic, so it is never evicted and uses few partitions.
    Each micro-batch upserts the windows that it changed.
    """

    output_mode = "update"
    _STATE_PARTITIONS = 2

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        schema = "window_start timestamp_ntz, calls long, abandoned long, longest_seconds long, period long"
        self.windows = self.table("windows", "period", schema)

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        with overridden(
            source_df.sparkSession,
            "spark.sql.shuffle.partitions",
            self._STATE_PARTITIONS,
        ):
            return super().start(source_df, every)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return (
            CallCentre(source_df, rules=self.rules)
            .ivr.withColumn("call_time", seconds_to_timestamp(col("call_second")))
            .groupBy(
                window("call_time", "60 minutes", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("calls"),
                count_if(~col("answered")).alias("abandoned"),
                F.max("talk_seconds").alias("longest_seconds"),
            )
            .select(
                "*", self.period_of(timestamp_to_micros(col("window_start")) / MICROS)
            )
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            # Consume the whole batch even on a replay, since that is what advances Spark's state store.
            periods = self.windows.partitions_of(updates_df)
            if not is_batch_committed(self.windows, batch_id):
                unchanged_df = self.windows.read(periods).join(
                    updates_df, "window_start", "left_anti"
                )
                self.windows.replace(
                    periods, unchanged_df.unionByName(updates_df), batch_id=batch_id
                )

    def result(self) -> DataFrame:
        return self.windows.read().drop("period")
