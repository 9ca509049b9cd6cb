"""Data quality checks for the help desk tables: referential integrity and category classification."""

from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from deskline.functions.tickets import category_class
from deskline.operators.joins import union_by_name
from deskline.sources.tables import create_local_df
from deskline.tickets.desk import Desk


class ForeignKey(NamedTuple):
    """A column that references the ids of ``target``, which is a table name or a lookup kind."""

    table: str
    column: str
    target: str


LOOKUP_KINDS = ("entity", "requesttype", "ola", "sla")
FOREIGN_KEYS = (
    ForeignKey("tickets", "itilcategories_id", "desk_categories"),
    ForeignKey("tickets", "locations_id", "desk_locations"),
    ForeignKey("tickets", "users_id_recipient", "desk_users"),
    ForeignKey("tickets", "users_id_lastupdater", "desk_users"),
    ForeignKey("tickets", "entities_id", "entity"),
    ForeignKey("tickets", "requesttypes_id", "requesttype"),
    ForeignKey("tickets", "olas_id_ttr", "ola"),
    ForeignKey("tickets", "slas_id_ttr", "sla"),
    ForeignKey("ticket_users", "tickets_id", "tickets"),
    ForeignKey("ticket_users", "users_id", "desk_users"),
    ForeignKey("ticket_tasks", "tickets_id", "tickets"),
    ForeignKey("ticket_tasks", "users_id", "desk_users"),
    ForeignKey("ticket_items", "tickets_id", "tickets"),
    ForeignKey("ticket_surveys", "tickets_id", "tickets"),
)
_REFERENCED_TABLES = sorted({fk.target for fk in FOREIGN_KEYS})


def check_referential_integrity(desk: Desk) -> DataFrame:
    """Count the matched, unset (id 0) and dangling references for each foreign key.

    Each referencing table is scanned once, and its rows are pre-aggregated by id before the join.
    Foreign keys and targets are encoded as indexes into ``FOREIGN_KEYS`` and ``_REFERENCED_TABLES``
    to reduce the shuffle size.
    """

    def unpivot_foreign_keys(table: str, fks: list[ForeignKey]) -> DataFrame:
        struct_exprs = ", ".join(
            f"struct({FOREIGN_KEYS.index(fk)} AS number, {_REFERENCED_TABLES.index(fk.target)} AS target, "
            f"{fk.column} AS id)"
            for fk in fks
        )
        return desk.table(table).selectExpr(f"inline(array({struct_exprs}))")

    def select_target_ids(target: str) -> DataFrame:
        target_df = (
            desk.lookups(target) if target in LOOKUP_KINDS else desk.table(target)
        )
        return target_df.selectExpr(
            f"{_REFERENCED_TABLES.index(target)} AS target", "id", "true AS found"
        )

    references = [
        unpivot_foreign_keys(table, list(fks))
        for table, fks in groupby(FOREIGN_KEYS, lambda fk: fk.table)
    ]
    counts = (
        union_by_name(references)
        .groupBy("number", "target", "id")
        .count()
        .join(
            union_by_name(map(select_target_ids, _REFERENCED_TABLES)),
            ["id", "target"],
            "left",
        )
        .groupBy("number")
        .agg(
            expr("sum(count) FILTER (WHERE found) AS n_matched"),
            expr("sum(count) FILTER (WHERE found IS NULL AND id = 0) AS n_unset"),
            expr("sum(count) FILTER (WHERE found IS NULL AND id != 0) AS n_dangling"),
        )
    )
    fk_names = [
        (index, f"{fk.table}.{fk.column}") for index, fk in enumerate(FOREIGN_KEYS)
    ]
    all_fks = create_local_df(counts.sparkSession, fk_names, "number int, link string")
    return all_fks.join(counts, "number", "left").drop("number").fillna(0)


def category_usage(desk: Desk) -> DataFrame:
    """Return each category's class, its class under accent-sensitive matching, and its ticket count.

    A heavily used category with no class needs a classification rule. If the two classes differ, the
    category's spelling needs fixing.
    """
    path = col("completename")
    ticket_counts = desk.tickets.groupBy(col("itilcategories_id").alias("id")).count()
    categories = desk.table("desk_categories").join(ticket_counts, "id", "left")
    return categories.select(
        "id",
        path.alias("category"),
        category_class(path, desk.rules).alias("categoria"),
        category_class(path, replace(desk.rules, fold_accents=False)).alias(
            "categoria_as_spelled"
        ),
        zeroifnull("count").alias("n_tickets"),
    )
