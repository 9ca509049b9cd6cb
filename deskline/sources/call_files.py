"""Read call-record CSV files from a directory tree, parsing each file according to its own header.

Spark's CSV source applies one schema to all files and would silently misalign those with a different column order.
It also skips or decompresses files based on their names. This reader splits every file into byte ranges, regardless
of name or size. Only the range metadata is shuffled; each task reads its ranges once, along with the file's header,
and the lines are parsed in the JVM.
"""

import csv
import io
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sequence,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskline.sources.file_tree import get_arrow_file_system, list_tree
from deskline.sources.schemas import FILE_COLUMNS, RECORD_COLUMNS
from deskline.sources.storage import StoragePath
from deskline.workspace import ship_package

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
RANGE_BYTES = 8 * 1024 * 1024

_BYTES_PER_TASK = 128 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
_FILE_OPEN_COST_BYTES = 128 * 1024
_RANGE_SCHEMA = (
    "file_path string, lines array<string>, absent int, positions array<int>, "
    "extra_names array<string>, extra_positions array<int>"
)


def read_call_files(
    spark: SparkSession, root: str, year: int | None = None
) -> DataFrame:
    """Read all call files under ``root``, or only the ``year`` directory without listing other years.

    A missing year directory yields no records, but a missing root raises ``FileNotFoundError``.
    """
    return parse_call_files(
        list_tree(spark, root, "" if year is None else str(year)), root
    )


def parse_call_files(
    files_df: DataFrame, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Parse the listed files into one row per data line: ``file_path``, the 129 record columns and ``extra_columns``.

    All values are strings. Empty fields, missing columns and missing trailing fields are null. Columns outside the
    expected schema go into the ``extra_columns`` map, keyed by lowercase name. Blank lines, and byte-order marks at
    the start of any line, are ignored. ``range_bytes`` does not affect the result.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    total_cost_bytes = files_df.agg(
        zeroifnull(F.sum(col("length") + _FILE_OPEN_COST_BYTES))
    ).first()[0]
    ranges_df = (
        files_df.where("length > 0")
        .withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
        )
        .select(
            "file_path",
            "start",
            least(col("start") + range_bytes, "length").alias("end"),
        )
        .repartition(
            max(
                spark.sparkContext.defaultParallelism,
                total_cost_bytes // _BYTES_PER_TASK,
            ),
            "file_path",
            "start",
        )
    )
    schema = StructType.fromDDL(_RANGE_SCHEMA)
    read_partition = partial(
        _read_ranges, root=str(StoragePath(spark, root)), schema=to_arrow_schema(schema)
    )
    return _parse_records(ranges_df.mapInArrow(read_partition, schema))


def read_lines_in_range(
    file: io.BufferedIOBase, start: int, end: int
) -> tuple[str, str]:
    """Return the file's header and the text of the data lines that start within the byte range ``[start, end)``."""
    bom = BYTE_ORDER_MARK.encode()
    header = next(
        (line for line in iter(file.readline, b"") if line.replace(bom, b"").strip()),
        b"",
    )
    if file.tell() < start:
        file.seek(start - 1)
        file.readline()
    remaining_bytes = end - file.tell()
    text = (
        file.read(remaining_bytes - 1) + file.readline() if remaining_bytes > 0 else b""
    )
    return header.replace(bom, b"").decode(errors="replace"), text.decode(
        errors="replace"
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        paths, texts, *alignments = map(list, zip(*rows))
        lines = pc.split_pattern(pa.array(texts), "\n")
        trimmed = pc.utf8_rtrim(pc.utf8_ltrim(lines.values, BYTE_ORDER_MARK), "\r")
        return pa.record_batch(
            [paths, pa.ListArray.from_arrays(lines.offsets, trimmed), *alignments],
            schema,
        )

    file_system, rows, buffered_size = get_arrow_file_system(root), [], 0
    for batch in batches:
        for path, start, end in zip(*batch.to_pydict().values()):
            with io.BufferedReader(file_system.open_input_file(path)) as file:
                header, text = read_lines_in_range(file, start, end)
            rows.append((path, text, *_align_header(header)))
            buffered_size += len(header) + len(text)
            if buffered_size >= RANGE_BYTES:
                yield to_record_batch(rows)
                rows, buffered_size = [], 0
    if rows:
        yield to_record_batch(rows)


@lru_cache(maxsize=64)
def _align_header(header: str) -> tuple[int, list[int] | None, list[str], list[int]]:
    """Map a CSV header to the expected column order, returning ``(absent, positions, extra_names, extra_positions)``.

    If the header is a prefix of ``FILE_COLUMNS``, only the number of missing trailing columns is set. Otherwise the
    result holds the field index of each expected column (-1 if missing) and the names and indices of extra columns.
    """
    names = [
        name.strip('" \t').lower()
        for name in next(csv.reader([header.replace("\r", "")]), [])
    ]
    if names == list(FILE_COLUMNS[: len(names)]):
        return len(FILE_COLUMNS) - len(names), None, [], []
    index_by_name = {}
    for index, name in enumerate(names):
        index_by_name.setdefault(name, index)
    positions = [index_by_name.pop(name, -1) for name in FILE_COLUMNS]
    index_by_name.pop("", None)
    return 0, positions, list(index_by_name), list(index_by_name.values())


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(r'((?:"[^"]*+")*+[^,]*+),'))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_records(ranges_df: DataFrame) -> DataFrame:
    """Align and parse each range's lines into ``file_path``, the record columns and the ``extra_columns`` map."""
    line = col("line")
    reordered_line = array_join(
        transform("positions", lambda index: get("fields", index)), ",", ""
    )
    # Spark parses a line much faster if it has as many fields as the schema.
    padded_line = concat(line, repeat(lit(","), col("absent")))
    schema = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
    record = from_csv(coalesce(reordered_line, padded_line), schema, {"escape": '"'})
    extras = map_from_arrays(
        "extra_names",
        transform(
            "extra_positions", lambda index: _unquote_field(get("fields", index))
        ),
    )
    # Exploding a single-element array stops the optimizer from inlining an expensive expression at every use.
    return (
        ranges_df.withColumn("line", explode("lines"))
        .where(line.rlike(r"\S"))
        .withColumn(
            "fields",
            explode(array(when(isnotnull("positions"), _split_csv_fields(line)))),
        )
        .select("file_path", inline(array(record)), extras.alias("extra_columns"))
    )
