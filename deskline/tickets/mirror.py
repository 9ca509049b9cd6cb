"""A reporting replica of the tickets table, kept up to date by incremental merges."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, when

from deskline.sources.versioned import VersionedTable
from deskline.tickets.desk import exclude_deleted

_ID_BLOCK_BITS = 20
_NUM_BLOCKS = 4096


def id_block(ticket_id: Column) -> Column:
    """Return a ticket's partition key. Adjacent ids share a partition, so recent changes touch few partitions."""
    return pmod(shiftright(ticket_id, _ID_BLOCK_BITS), _NUM_BLOCKS)


class TicketMirror:
    """The stored ticket replica. Its rows and its ``date_mod`` watermark are committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, "id_block")

    @property
    def merged_until(self) -> datetime:
        return datetime.fromisoformat(self.table.notes["merged_until"])

    def load(self, tickets: DataFrame, merged_until: datetime | None = None) -> None:
        """Overwrite the replica with a full load. The ``merged_until`` watermark defaults to the latest ``date_mod``."""
        merged_until = (
            merged_until or tickets.agg(F.max("date_mod")).first()[0] or datetime.min
        )
        snapshot = self._stamped(exclude_deleted(tickets)).withColumn(
            "added_in", col("changed_in")
        )
        self.table.overwrite(snapshot, merged_until=merged_until.isoformat())

    def merge(self, tickets: DataFrame) -> None:
        """Upsert or delete the tickets modified at or after the ``merged_until`` watermark.

        Changes exactly at the watermark are reprocessed, since more with that timestamp may have arrived.
        Only partitions that contain a change are rewritten.
        """
        watermark = lit(self.merged_until.isoformat()).cast("timestamp_ntz")
        changes = self._stamped(tickets.filter(col("date_mod") >= watermark))
        partition_watermarks = dict(
            changes.groupBy("id_block").agg(F.max("date_mod")).collect()
        )
        existing = self.table.read(partition_watermarks)
        unchanged = existing.join(changes.select("id"), "id", "left_anti")
        upserts = (
            exclude_deleted(changes)
            .join(existing.select("id", "added_in"), "id", "left")
            .withColumn("added_in", coalesce("added_in", "changed_in"))
        )
        merged_until = max(
            partition_watermarks.values(), default=self.merged_until
        ).isoformat()
        self.table.replace(
            partition_watermarks,
            unchanged.unionByName(upserts),
            merged_until=merged_until,
        )

    def read(self) -> DataFrame:
        """Return the replica with each ticket's ``outcome`` in the latest commit: 'inserted', 'updated' or 'kept'."""
        outcome = (
            when(col("added_in") == self.table.version, "inserted")
            .when(col("changed_in") == self.table.version, "updated")
            .otherwise("kept")
        )
        return (
            self.table.read()
            .withColumn("outcome", outcome)
            .drop("added_in", "changed_in", "id_block")
        )

    def _stamped(self, tickets: DataFrame) -> DataFrame:
        return tickets.withColumns(
            {"id_block": id_block(col("id")), "changed_in": lit(self.table.version + 1)}
        )
