"""Base class and helpers for streaming jobs: sources, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from deskline.functions.clock import DAY, floor_div
from deskline.settings import CALL_RULES, CallRules
from deskline.sources.schemas import TABLE_SCHEMAS
from deskline.sources.versioned import APPENDS_PER_COMPACTION, VersionedTable
from deskline.workspace import scratch_scope


def read_table_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files in a landing directory using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .parquet(landing_dir)
    )


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table has already committed this batch, which Spark may replay after a restart."""
    last_batch_id = table.notes.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"the checkpoint is at batch {batch_id}, but its table is at batch {last_batch_id}"
        )
    return batch_id == last_batch_id


def append_batch(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Idempotently append a batch, without a shuffle, to a table partitioned by ``lot`` (a range of batch ids)."""
    if not is_batch_committed(table, batch_id):
        batch_group = lit(batch_id // APPENDS_PER_COMPACTION)
        table.append(
            rows.withColumn("lot", batch_group), regroup=False, batch_id=batch_id
        )


def append_changelog(
    table: VersionedTable, before_df: DataFrame, after_df: DataFrame, batch_id: int
) -> None:
    """Replace the distinct rows ``before_df`` with ``after_df`` by appending only the difference.

    In the table's ``sign`` column, 1 inserts a row and -1 retracts it. Compaction drops pairs that cancel out.
    """
    changelog_df = before_df.withColumn("sign", lit(-1)).union(
        after_df.select(*before_df.columns, lit(1))
    )
    table.append(_sum_signs(changelog_df), fold=_sum_signs, batch_id=batch_id)


def resolve_changelog(signed: DataFrame) -> DataFrame:
    """Return the current rows after applying all inserts and retractions written by ``append_changelog``."""
    return _sum_signs(signed).drop("sign")


def _sum_signs(signed: DataFrame) -> DataFrame:
    return (
        signed.groupBy(*signed.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


class StreamJob(ABC):
    """Base class for a streaming job whose tables and checkpoint live under one ``root`` on shared storage.

    Each table commits its last batch id atomically with its rows. If the job fails between two table writes,
    the replayed batch therefore updates only the tables that have not committed it. ``period_days`` is the
    partition width of the time-partitioned tables and must not change for a given root.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_days: int = 1,
        rules: CallRules = CALL_RULES,
    ):
        self.spark = spark
        self.root = root
        self.rules = rules
        self.period_seconds = period_days * DAY

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``. These also prune the source read."""

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with the trigger interval ``every``. If omitted, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(scratch_scope()(self.add_batch))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, source_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start or resume the query, wait for it to terminate, and return the result."""
        self.start(source_df, every).awaitTermination()
        return self.result()

    def table(
        self, name: str, partition_column: str, schema: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", partition_column, schema
        )

    def period_of(self, seconds: Column) -> Column:
        return floor_div(seconds, self.period_seconds).alias("period")
