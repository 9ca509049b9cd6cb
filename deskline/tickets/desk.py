"""Access to the service desk tables, with the filters and lookups shared by ticket jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from enum import IntEnum
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deskline.functions.clock import start_of_day
from deskline.functions.tickets import category_class, full_name
from deskline.operators.joins import broadcast_if_small
from deskline.settings import TICKET_RULES, TicketRules
from deskline.sources.database import Database, cast_to_schema
from deskline.sources.schemas import TABLE_SCHEMAS
from deskline.sources.tables import read_table

SOLVED, CLOSED = 5, 6
TIME_TO_RESOLVE = 0


class ActorType(IntEnum):
    """A user's role on a ticket, as stored in ``actor_type``."""

    REQUESTER = 1
    ASSIGNEE = 2
    OBSERVER = 3


@dataclass(frozen=True)
class Desk:
    """Access to the service desk tables. ``table`` loads one by name from files, a catalog or a database."""

    table: Callable[[str], DataFrame]
    rules: TicketRules = TICKET_RULES

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Desk":
        return cls(cache(partial(read_table, spark, data_dir)))

    @classmethod
    def connect(
        cls, spark: SparkSession, database: Database, num_readers: int = 8
    ) -> "Desk":
        """Read from the live service desk database, whose tables may omit columns that no job uses."""

        def load_table(name: str) -> DataFrame:
            return cast_to_schema(
                database.read_table(spark, name, readers=num_readers),
                TABLE_SCHEMAS[name],
            )

        return cls(cache(load_table))

    @cached_property
    def tickets(self) -> DataFrame:
        """The tickets included in reports: not deleted and with a known status."""
        return filter_known_status(exclude_deleted(self.table("tickets")), self.rules)

    def actors(self, role: ActorType) -> DataFrame:
        """Return ``tickets_id``, ``users_id`` and ``alternative_email`` for every actor with the given role."""
        actors_df = self.table("ticket_users").filter(col("actor_type") == role.value)
        return actors_df.select("tickets_id", "users_id", "alternative_email")

    def lookups(self, kind: str) -> DataFrame:
        """Return the lookup table of the given kind: 'entity', 'requesttype', 'sla' or 'ola'."""
        return self.table("desk_lookups").filter(col("kind") == kind)

    def resolution_levels(self, kind: str) -> DataFrame:
        """Return the external ('sla') or internal ('ola') service levels for time to resolve."""
        return self.lookups(kind).filter(col("level_type") == TIME_TO_RESOLVE)

    def with_class(self, tickets_df: DataFrame) -> DataFrame:
        """Add ``categoria``. The classification rules are evaluated once per category, not once per ticket."""
        label = category_class(col("completename"), self.rules)
        classified_df = join_lookup(
            tickets_df,
            "itilcategories_id",
            self.table("desk_categories"),
            categoria=label,
        )
        return classified_df.fillna({"categoria": self.rules.unclassified})

    def with_user_name(
        self, rows: DataFrame, user_id_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the untrimmed full name of the user referenced by ``user_id_col``."""
        user_name = full_name(col("firstname"), col("realname"))
        return join_lookup(
            rows, user_id_col, self.table("desk_users"), **{output_col: user_name}
        )


def join_lookup(
    rows: DataFrame, key: str, lookup_df: DataFrame, **columns: Column
) -> DataFrame:
    """Add ``columns`` by left-joining ``key`` to the ``id`` of ``lookup_df``. Unmatched rows get nulls."""
    projected_df = lookup_df.select(
        col("id").alias("_id"), *[expr.alias(name) for name, expr in columns.items()]
    )
    return rows.join(
        broadcast_if_small(projected_df), col(key) == col("_id"), "left"
    ).drop("_id")


def exclude_deleted(tickets_df: DataFrame) -> DataFrame:
    return tickets_df.filter(col("is_deleted") == 0)


def filter_known_status(
    tickets_df: DataFrame, rules: TicketRules = TICKET_RULES
) -> DataFrame:
    return tickets_df.filter(col("status").isin([code for code, _ in rules.statuses]))


def is_unsolved() -> Column:
    return col("status") < SOLVED


def filter_opened_before(tickets_df: DataFrame, cutoff_date: date) -> DataFrame:
    return tickets_df.filter(col("opendate") < start_of_day(cutoff_date))


def filter_opened_days_ago(
    tickets_df: DataFrame, as_of: date, max_days: int = 1, min_days: int = 1
) -> DataFrame:
    """Return tickets opened between ``max_days`` and ``min_days`` days before ``as_of``, both days inclusive."""
    if max_days < min_days:
        raise ValueError(
            f"the farthest day ({max_days}) cannot be nearer than the nearest ({min_days})"
        )
    recent_df = tickets_df.filter(
        col("opendate") >= start_of_day(as_of - timedelta(max_days))
    )
    return filter_opened_before(recent_df, as_of - timedelta(min_days - 1))
