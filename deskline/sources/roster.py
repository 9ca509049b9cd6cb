"""Read the manually maintained roster of agents, their phones and their extensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from deskline.operators.projection import select_first_columns, normalize_column_names
from deskline.sources.schemas import TABLE_SCHEMAS
from deskline.sources.tables import MissingInputError, read_table

# Later columns hold free-text notes and are dropped.
ROSTER_COLUMN_COUNT = 7
ROSTER_KEY_COLUMNS = ("nombre_jabber", "anexo", "nombre_de_agente")


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_first_columns(
        read_table(spark, data_dir, "agent_roster"), ROSTER_COLUMN_COUNT
    )


def load_roster(spark: SparkSession, path: str) -> DataFrame:
    """Load the roster from a ``.csv`` file, or from the ``agent_roster`` table if ``path`` is a data directory."""
    return (
        read_roster_sheet(spark, path)
        if path.lower().endswith(".csv")
        else read_roster(spark, path)
    )


def normalize_extension(extension: Column) -> Column:
    """Normalize an extension to a string comparable with dialled numbers, e.g. a spreadsheet's 30890.0 to '30890'."""
    return regexp_replace(extension.cast("string"), r"\A([0-9]+)\.0\z", "$1")


def read_roster_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the roster from a spreadsheet's CSV export, with headers such as 'NOMBRE JABBER'.

    Columns are matched by header name and read as strings. Missing optional columns are filled with nulls.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    roster_df = normalize_column_names(
        select_first_columns(raw_df, ROSTER_COLUMN_COUNT)
    )
    missing_columns = [
        name for name in ROSTER_KEY_COLUMNS if name not in roster_df.columns
    ]
    if missing_columns:
        raise MissingInputError(
            f"the first {ROSTER_COLUMN_COUNT} columns of {path} lack {', '.join(missing_columns)}"
        )
    roster_df = roster_df.withColumn("anexo", normalize_extension(col("anexo")))
    return roster_df.to(TABLE_SCHEMAS["agent_roster"][:ROSTER_COLUMN_COUNT])
