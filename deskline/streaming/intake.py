"""Streaming jobs that ingest call files and deduplicate call records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from deskline.calls import legs
from deskline.operators.joins import broadcast_if_small, except_distinct
from deskline.sources.call_files import parse_call_files
from deskline.sources.file_tree import LISTING_SCHEMA, list_tree
from deskline.sources.storage import StoragePath, escape_glob
from deskline.sources.tables import empty_table
from deskline.streaming.job import StreamJob, append_batch, is_batch_committed
from deskline.workspace import materialize, scratch_scope


class FileIngest(StreamJob):
    """Appends enriched records from call files as they land, and quarantines records with an invalid epoch.

    Spark's file source would skip some file names and hold every path in memory. Instead, the executors list the
    directory tree and add new files to a manifest, which the stream reads. Each file is parsed using its own header.
    """

    def __init__(self, spark: SparkSession, root: str, files_dir: str, **options):
        super().__init__(spark, root, **options)
        self.files_dir = files_dir
        self.manifest = f"{root}/manifest"
        self.records = self.table("records", "lot")
        self.quarantine = self.table("quarantine", "lot")

    def follow(self, files_per_batch: int, every: str | None = None) -> DataFrame:
        """Poll for files at the interval ``every``. If omitted, ingest the available files and return the result."""
        self.announce(files_per_batch)
        manifest_reader = self.spark.readStream.schema(LISTING_SCHEMA).options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        query = self.start(manifest_reader.parquet(self.manifest), every)
        try:
            while every and not query.awaitTermination(
                _interval_to_seconds(self.spark, every)
            ):
                self.announce(files_per_batch)
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @scratch_scope()
    def announce(self, files_per_batch: int) -> None:
        """Add new files to the manifest, one part file per batch. Empty files are skipped until they have content."""
        files_df = list_tree(self.spark, self.files_dir).filter("length > 0")
        if StoragePath(self.spark, self.manifest).exists():
            manifest_df = self.spark.read.schema(LISTING_SCHEMA).parquet(
                escape_glob(self.manifest)
            )
            files_df = materialize(
                files_df.join(broadcast_if_small(manifest_df), "file_path", "left_anti")
            )
            if files_df.isEmpty():
                return
        files_df.hint("rebalance").write.option(
            "maxRecordsPerFile", files_per_batch
        ).parquet(self.manifest, "append")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = legs.split_records_and_quarantine(
            parse_call_files(batch_df, self.files_dir)
        )
        append_batch(self.records, self._enriched(valid_df), batch_id)
        append_batch(self.quarantine, rejected_df, batch_id)

    def result(self) -> DataFrame:
        if not self.records.exists:
            return self._enriched(
                empty_table(self.spark, "call_records").withColumn("file_path", lit(""))
            )
        return self.records.read().drop("lot")

    def _enriched(self, records_df: DataFrame) -> DataFrame:
        timed_df = legs.with_timing(legs.clean_records(records_df), self.rules)
        return legs.enrich(
            timed_df, ["file_path", "pkid", *legs.ENRICHED_COLUMNS], self.rules
        )


class RecordDedup(StreamJob):
    """Deduplicates call records, no matter how late a duplicate arrives.

    A duplicate has the same origination time as the original, so each micro-batch is checked only against
    the partitions for its own origination times.
    """

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        schema = (
            "pkid string, datetimeorigination long, datetimeconnect long, datetimedisconnect long, "
            "callingpartynumber string, destdevicename string, period long"
        )
        self.records = self.table("records", "period", schema)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        period = self.period_of(col(legs.ORIGINATION))
        valid_df = legs.clean_records(source_df).filter("pkid != ''")
        return valid_df.select(
            "pkid", *legs.EPOCHS, "callingpartynumber", "destdevicename", period
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.records, batch_id):
            existing_df = self.records.read(self.records.partitions_of(batch_df))
            self.records.append(
                except_distinct(batch_df, existing_df), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.records.read().drop("period")


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    """Convert an interval such as '1 minute' to whole seconds, with a minimum of one."""
    epoch = timestamp_seconds(lit(0))
    return max(
        spark.range(1)
        .select(unix_seconds(epoch + lit(interval).cast("interval")))
        .first()[0],
        1,
    )
