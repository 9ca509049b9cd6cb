"""Joins between call legs and the agent roster. Join keys are compared exactly, and null keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from deskline.operators.joins import broadcast_if_small
from deskline.settings import CALL_RULES, CallRules
from deskline.sources.tables import create_local_df

CALLED_NUMBERS = ("originalcalledpartynumber", "finalcalledpartynumber")


def get_roster_devices(roster: DataFrame) -> DataFrame:
    """Count the roster rows (``listings``) and non-null extensions (``extensions``) for each ``device``."""
    return (
        roster.filter(isnotnull("nombre_jabber"))
        .groupBy(col("nombre_jabber").alias("device"))
        .agg(count("*").alias("listings"), count("anexo").alias("extensions"))
    )


def filter_with_extension(roster: DataFrame) -> DataFrame:
    return roster.filter(isnotnull("anexo"))


def get_allowed_extensions(
    roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Return the union of agent extensions and shared lines as a single ``extension`` column."""
    shared_lines = create_local_df(
        roster.sparkSession, zip(rules.shared_lines), "extension string"
    )
    return shared_lines.union(filter_with_extension(roster).select("anexo"))


def filter_by_agent_device(
    legs: DataFrame, roster: DataFrame, device_col: str
) -> DataFrame:
    """Keep legs whose ``device_col`` value is in the roster. Duplicate roster entries do not duplicate legs."""
    return legs.join(
        broadcast_if_small(roster), col(device_col) == col("nombre_jabber"), "left_semi"
    )


def join_agents(legs: DataFrame, roster: DataFrame, device_col: str) -> DataFrame:
    """Inner join legs to the roster on ``device_col``. A device listed twice produces two rows per leg."""
    return legs.join(
        broadcast_if_small(roster), col(device_col) == col("nombre_jabber")
    )


def filter_by_allowed_extensions(legs: DataFrame, extensions: DataFrame) -> DataFrame:
    """Keep legs whose original and final called numbers are both in ``extensions``."""
    allowed_extensions = broadcast_if_small(extensions)
    for number_col in CALLED_NUMBERS:
        legs = legs.join(
            allowed_extensions, col(number_col) == col("extension"), "left_semi"
        )
    return legs


def with_roster_counts(
    legs: DataFrame, roster: DataFrame, device_col: str
) -> DataFrame:
    """Add ``<device_col>_listings`` and ``<device_col>_extensions``, both null for devices not in the roster."""
    counts = get_roster_devices(roster).toDF(
        device_col, f"{device_col}_listings", f"{device_col}_extensions"
    )
    return legs.join(broadcast_if_small(counts), device_col, "left")


def with_roster_attributes(
    legs: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Enrich legs with roster attributes without dropping or duplicating rows.

    Adds roster counts for both devices, and ``is_allowed``, which is true if both called numbers are allowed.
    """
    legs = with_roster_counts(
        with_roster_counts(legs, roster, "origdevicename"), roster, "destdevicename"
    )
    allowed_extensions = broadcast_if_small(
        get_allowed_extensions(roster, rules).distinct()
    )
    original_col, final_col = CALLED_NUMBERS
    return (
        legs.join(
            allowed_extensions.toDF("_dialled"),
            col(original_col) == col("_dialled"),
            "left",
        )
        .join(
            allowed_extensions.toDF("_reached"),
            col(final_col) == col("_reached"),
            "left",
        )
        .withColumn("is_allowed", isnotnull("_dialled") & isnotnull("_reached"))
        .drop("_dialled", "_reached")
    )
