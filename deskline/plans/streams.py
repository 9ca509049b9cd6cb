"""Structured Streaming jobs. Each resumes from the checkpoint in its ``output_dir``.

``landing_dir`` receives new Parquet files for the streamed table, and ``data_dir`` holds the static
tables. ``every`` is the trigger interval, such as '1 minute'. If it is omitted, the job processes all
available input, stops, and returns the current contents of its output tables.
"""

from pyspark.sql import DataFrame, SparkSession

from deskline.sources.roster import read_roster
from deskline.streaming.effort import TicketEffort
from deskline.streaming.episodes import CallerEpisodes
from deskline.streaming.handoffs import MenuHandoffs
from deskline.streaming.intake import FileIngest, RecordDedup
from deskline.streaming.job import read_table_stream
from deskline.streaming.live_reports import LiveCallReports, Wallboard
from deskline.streaming.status_history import StatusHistory
from deskline.tickets.desk import Desk


def follow_call_files(
    spark: SparkSession,
    files_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Ingest each call file once as it lands and append its enriched records to a table."""
    return FileIngest(spark, output_dir, files_dir).follow(files_per_batch, every)


def follow_distinct_records(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
    period_days: int = 1,
) -> DataFrame:
    """Deduplicate the call record stream, as the phone system can re-send records days later."""
    job = RecordDedup(spark, output_dir, period_days=period_days)
    return job.run(
        read_table_stream(spark, landing_dir, "call_records", files_per_batch), every
    )


def follow_call_reports(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Incrementally update the three call reports from a single stream of call records."""
    job = LiveCallReports(spark, output_dir, read_roster(spark, data_dir))
    return job.run(
        read_table_stream(spark, landing_dir, "call_records", files_per_batch), every
    )


def follow_wallboard(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
    period_days: int = 30,
) -> DataFrame:
    """Aggregate IVR traffic for a wallboard over a one-hour window that slides every 15 minutes."""
    job = Wallboard(spark, output_dir, period_days=period_days)
    return job.run(
        read_table_stream(spark, landing_dir, "call_records", files_per_batch), every
    )


def follow_caller_episodes(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
    period_days: int = 1,
) -> DataFrame:
    """Sessionize each caller's redials into episodes to measure the attempts needed to get an answer."""
    job = CallerEpisodes(
        spark, output_dir, read_roster(spark, data_dir), period_days=period_days
    )
    return job.run(
        read_table_stream(spark, landing_dir, "call_records", files_per_batch), every
    )


def follow_menu_handoffs(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
    period_days: int = 1,
) -> DataFrame:
    """Join IVR legs to the agent legs that follow them."""
    job = MenuHandoffs(
        spark, output_dir, read_roster(spark, data_dir), period_days=period_days
    )
    return job.run(
        read_table_stream(spark, landing_dir, "call_records", files_per_batch), every
    )


def follow_ticket_effort(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain running effort totals per ticket as tasks are logged."""
    job = TicketEffort(spark, output_dir, Desk.open(spark, data_dir).tickets)
    return job.run(
        read_table_stream(spark, landing_dir, "ticket_tasks", files_per_batch), every
    )


def follow_status_history(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain a timestamped status history for each ticket to support point-in-time lookups."""
    changes = read_table_stream(
        spark, landing_dir, "ticket_status_changes", files_per_batch
    )
    return StatusHistory(spark, output_dir).run(changes, every)
