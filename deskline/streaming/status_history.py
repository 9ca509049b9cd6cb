"""Ticket status history (SCD Type 2), updated incrementally as status changes are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from deskline.operators.joins import SemiJoinFilter
from deskline.streaming.job import (
    StreamJob,
    resolve_changelog,
    is_batch_committed,
    append_changelog,
)
from deskline.tickets.history import build_status_periods
from deskline.tickets.mirror import id_block


class StatusHistory(StreamJob):
    """Maintains one row per ticket and status period.

    A late change can split a period at any earlier change, so the raw changes are stored too. Each micro-batch
    rebuilds the periods of its own tickets and writes only those that differ.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        change_ddl = "id long, changed_at timestamp_ntz, new_status int"
        period_ddl = "period_no long, status int, valid_from timestamp_ntz, valid_to timestamp_ntz"
        self.changes = self.table(
            "changes", "id_block", f"tickets_id long, {change_ddl}, id_block long"
        )
        self.periods = self.table(
            "periods",
            "id_block",
            f"tickets_id long, {period_ddl}, id_block long, sign long",
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        changes_df = source_df.filter(isnotnull("changed_at")).select(
            "tickets_id", "id", "changed_at", "new_status"
        )
        return _with_id_block(changes_df)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.changes, batch_id):
            self.changes.append(batch_df, batch_id=batch_id)
        if not is_batch_committed(self.periods, batch_id):
            partitions = self.changes.partitions_of(batch_df)
            ticket_filter = SemiJoinFilter(batch_df, ["tickets_id"])
            before_df = resolve_changelog(
                ticket_filter.select_from(self.periods.read(partitions))
            )
            after_df = build_status_periods(
                ticket_filter.select_from(self.changes.read(partitions))
            )
            append_changelog(
                self.periods, before_df, _with_id_block(after_df), batch_id
            )

    def result(self) -> DataFrame:
        return resolve_changelog(self.periods.read()).drop("id_block")


def _with_id_block(df: DataFrame) -> DataFrame:
    return df.withColumn("id_block", id_block(col("tickets_id")))
