"""Running effort totals per ticket, updated as tasks are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskline.operators.joins import filter_by_key_range
from deskline.streaming.job import StreamJob, is_batch_committed
from deskline.tickets.mirror import id_block
from deskline.workspace import materialize


class TicketEffort(StreamJob):
    """Maintains the task count, total task time and latest task for each ticket in ``tickets`` that has tasks.

    Each micro-batch is aggregated to one row per ticket and merged into the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str, tickets: DataFrame):
        super().__init__(spark, root)
        self.tickets = tickets
        latest_ddl = "latest struct<taskdate timestamp_ntz, id long, users_id long>"
        self.totals = self.table(
            "totals",
            "id_block",
            f"tickets_id long, id_block long, n_tasks long, task_seconds long, {latest_ddl}",
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.withColumn("id_block", id_block(col("tickets_id"))).selectExpr(
            "tickets_id",
            "id_block",
            "1L AS n_tasks",
            "bigint(actiontime) AS task_seconds",
            "struct(taskdate, id, users_id) AS latest",
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.totals, batch_id):
            return
        batch_df = materialize(_aggregate_by_ticket(batch_df))
        partitions = self.totals.partitions_of(batch_df)
        tickets_df = filter_by_key_range(self.tickets, "id", batch_df, "tickets_id")
        matched_df = batch_df.join(
            tickets_df, col("tickets_id") == col("id"), "left_semi"
        )
        totals_df = _aggregate_by_ticket(
            self.totals.read(partitions).unionByName(matched_df)
        )
        self.totals.replace(partitions, totals_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "tickets_id",
            "n_tasks",
            "task_seconds",
            "latest.taskdate AS last_task_at",
            "latest.users_id AS last_users_id",
        )


def _aggregate_by_ticket(effort_df: DataFrame) -> DataFrame:
    """Sum effort per ticket. The latest task is chosen by date (nulls lowest), then id, never by arrival order."""
    return effort_df.groupBy("tickets_id", "id_block").agg(
        F.sum("n_tasks").alias("n_tasks"),
        F.sum("task_seconds").alias("task_seconds"),
        F.max("latest").alias("latest"),
    )
