"""Helpers for applying vectorized functions to a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskline.llm import ragged
from deskline.llm.expressions import columns_except, sanitize_text
from deskline.llm.texts import TextBuffer
from deskline.workspace import ship_package

Columns = Mapping[str, object]

# Intermediate arrays are dozens of times the size of the text. A text over this limit is processed alone, unsplit.
SLICE_BYTES = 1 << 20

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, unless the session already sets a limit.

    By default a batch holds 10,000 texts, and the JVM and Python each keep several off-heap copies of it.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "8m")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Split batches by the byte size of their ``text`` column, yielding each slice with its text buffer."""
    for batch in batches:
        for row_slice in ragged.bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice], TextBuffer.of(batch["text"][row_slice])


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, TextBuffer], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows with ``func``. The ``text`` column must not contain nulls."""
    prepare_executors(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            yield build_record_batch(func(batch, texts), schema)

    return df.mapInArrow(process_batches, ddl)


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    metrics_func: Callable[[TextBuffer], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``metrics_func`` computes for each text, replacing existing columns of the same name.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    prepare_executors(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def metrics_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in iter_text_slices(
            (pa.record_batch({"text": strings}) for strings in arrays), slice_bytes
        ):
            yield build_record_batch(metrics_func(texts), schema).to_struct_array()

    # Wrap the UDF in a generator expression so it is evaluated once even if a downstream filter uses its result.
    return df.select(
        *columns_except(df, schema.names),
        inline(array(metrics_udf(sanitize_text(text_col))))
    )
