"""Readers for the source tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskline.sources.schemas import TABLE_SCHEMAS
from deskline.sources.storage import StoragePath
from deskline.workspace import run_concurrently


class MissingInputError(Exception):
    """Raised when source tables or columns required by a job are missing."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return StoragePath(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet()


def require_columns(
    spark: SparkSession, data_dir: str, required_columns: Mapping[str, Iterable[str]]
) -> None:
    """Validate that the required tables and columns exist, raising one error that lists all missing inputs.

    Reading with a declared schema does not catch this, because Spark fills a missing column with nulls.
    """

    def find_missing(table: str) -> list[str]:
        if not has_table(spark, data_dir, table):
            return [f"table {table}"]
        actual_columns = {
            name.lower()
            for name in spark.read.parquet(table_path(data_dir, table)).columns
        }
        return [
            f"column {table}.{name}"
            for name in required_columns[table]
            if name not in actual_columns
        ]

    missing = list(
        chain(
            *run_concurrently(
                spark, [partial(find_missing, table) for table in required_columns]
            )
        )
    )
    if missing:
        raise MissingInputError(f"{data_dir} lacks {', '.join(missing)}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or job results as a local relation, which needs no Spark tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
