"""Per-ticket views of related tables. Each table is aggregated separately to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from deskline.functions.text import first_match
from deskline.functions.tickets import actor_name, category_level
from deskline.operators.joins import union_by_name
from deskline.tickets.desk import ActorType, Desk, join_lookup


def aggregate_requesters(desk: Desk) -> DataFrame:
    """Return each ticket's distinct '<user id> <email>' items as one sorted string, along with their count.

    Items are first sorted and concatenated by prefix. This spreads a ticket with many requesters across
    tasks, so the final aggregation only has to combine the partial strings.
    """
    separator = desk.rules.requester_separator
    chunk = struct("initials", array_join("items", separator).alias("text"))
    requester_lists = (
        desk.actors(ActorType.REQUESTER)
        .filter(isnotnull("alternative_email"))
        .selectExpr(
            "tickets_id AS id", "concat(users_id, ' ', alternative_email) AS item"
        )
        .groupBy("id", substring("item", 1, 4).alias("initials"))
        .agg(sort_array(collect_set("item")).alias("items"))
        .groupBy("id")
        .agg(
            sort_array(collect_list(chunk)).alias("pieces"),
            F.sum(size("items")).alias("n_items"),
        )
    )
    return desk.tickets.join(requester_lists, "id", "left").select(
        "id",
        array_join("pieces.text", separator).alias("requesters"),
        zeroifnull("n_items").alias("n_items"),
    )


def actors(desk: Desk) -> DataFrame:
    """Return the distinct actors and their names per ticket and role, with one null row for each unassigned role.

    Assigned and unassigned roles are computed separately. An outer join would produce both, but Spark
    can only split a skewed ticket across tasks in a semi or inner join.
    """
    roles = [role.value for role in ActorType]
    tickets = desk.tickets.select("id")
    ticket_users = (
        desk.table("ticket_users")
        .filter(col("actor_type").isin(roles))
        .selectExpr("tickets_id AS id", "actor_type", "users_id", "alternative_email")
    )
    assigned = desk.with_user_name(
        ticket_users.distinct().join(tickets, "id", "left_semi"),
        "users_id",
        "user_name",
    )
    role_bitmasks = ticket_users.groupBy("id").agg(
        expr("bit_or(shiftleft(1, actor_type)) AS filled")
    )
    unassigned = (
        tickets.join(role_bitmasks, "id", "left")
        .withColumn("actor_type", explode(lit(roles)))
        .filter("getbit(coalesce(filled, 0), actor_type) = 0")
    )
    role_name = first_match(
        [(col("actor_type") == role.value, role.name.lower()) for role in ActorType], ""
    )
    return union_by_name([assigned, unassigned]).select(
        "id",
        role_name.alias("actor_role"),
        "users_id",
        "alternative_email",
        actor_name(col("users_id"), col("alternative_email"), col("user_name")).alias(
            "actor_name"
        ),
    )


def with_service_levels(tickets: DataFrame, desk: Desk) -> DataFrame:
    """Add the names of the internal (``ola``) and external (``sla``) time-to-resolve service levels."""
    for kind in ("ola", "sla"):
        tickets = join_lookup(
            tickets,
            f"{kind}s_id_ttr",
            desk.resolution_levels(kind),
            **{kind: col("name")},
        )
    return tickets


def with_category_levels(tickets: DataFrame, desk: Desk) -> DataFrame:
    """Add the ``category`` path and its first two levels, ``cat_1`` and ``cat_2``."""
    path = col("completename")
    levels = {
        "category": path,
        "cat_1": category_level(path, 1),
        "cat_2": category_level(path, 2),
    }
    return join_lookup(
        tickets, "itilcategories_id", desk.table("desk_categories"), **levels
    )


def join_dimensions(desk: Desk) -> DataFrame:
    """Return the entity, resolution service levels and category of each ticket."""
    tickets = join_lookup(
        desk.tickets, "entities_id", desk.lookups("entity"), entity=col("name")
    )
    tickets = with_category_levels(with_service_levels(tickets, desk), desk)
    return tickets.select("id", "entity", "ola", "sla", "category", "cat_1", "cat_2")


def summarize_child_tables(desk: Desk) -> DataFrame:
    """Return per-ticket counts of distinct assets, tasks, known task authors and surveys, plus total task time."""
    assets = (
        desk.table("ticket_items")
        .select("tickets_id", "itemtype", "items_id")
        .distinct()
        .selectExpr("tickets_id", "1 AS n_assets")
    )
    tasks_per_author = (
        desk.table("ticket_tasks")
        .groupBy("tickets_id", "users_id")
        .agg(count("*").alias("n_tasks"), F.sum("actiontime").alias("task_seconds"))
    )
    task_stats = join_lookup(
        tasks_per_author, "users_id", desk.table("desk_users"), n_task_authors=lit(1)
    )
    surveys = desk.table("ticket_surveys").selectExpr("tickets_id", "1 AS n_surveys")
    tickets = desk.tickets.selectExpr("id AS tickets_id", "true AS counts")

    metric_cols = ["n_assets", "n_tasks", "task_seconds", "n_task_authors", "n_surveys"]
    return (
        union_by_name([tickets, assets, task_stats, surveys])
        .groupBy(col("tickets_id").alias("id"))
        .agg(
            F.max("counts").alias("counts"),
            *[zeroifnull(F.sum(name)).alias(name) for name in metric_cols],
        )
        .filter("counts")
        .drop("counts")
    )
