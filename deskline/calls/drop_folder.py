"""Drop folder audits, computed from a DataFrame of files with ``file_path`` and ``file_text`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    count,
    expr,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    xxhash64,
)

from deskline.functions.text import path_prefixes
from deskline.sources.call_files import BYTE_ORDER_MARK
from deskline.sources.schemas import FILE_COLUMNS


def count_files_by_folder(files: DataFrame) -> DataFrame:
    """Return the direct and recursive file counts for each folder. The root folder is '.'."""
    segments = array_remove(split("home", "/"), "")
    ancestors = array_prepend(path_prefixes(segments, "/"), ".")
    return (
        files.groupBy(regexp_replace("file_path", r"[^/]*+\z", "").alias("home"))
        .count()
        .select(
            "count",
            size(segments).alias("home_depth"),
            posexplode(ancestors).alias("depth", "folder"),
        )
        .groupBy("folder")
        .agg(
            expr("sum(if(depth = home_depth, count, 0)) AS n_files"),
            F.sum("count").alias("n_files_below"),
        )
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count the files with each distinct header and report its missing, extra and reordered columns."""
    first_line = rtrim(substring_index("file_text", "\n", 1), lit("\r"))
    header = lower(replace(ltrim(first_line, lit(BYTE_ORDER_MARK)), lit('"')))
    actual_columns = split("header", ",")
    expected_columns = split(lit(",".join(FILE_COLUMNS)), ",")
    positions = array_remove(
        transform(actual_columns, lambda name: array_position(expected_columns, name)),
        0,
    )
    return (
        # Headers are long and share a prefix, so group by their hash first to keep key comparisons cheap.
        files.groupBy(xxhash64(header), header.alias("header"))
        .agg(F.min("file_path").alias("first_file"), count("*").alias("n_files"))
        .filter("header != ''")
        .select(
            "first_file",
            "n_files",
            size(actual_columns).alias("n_columns"),
            size(array_except(expected_columns, actual_columns)).alias("n_missing"),
            array_join(
                sort_array(array_except(actual_columns, expected_columns)), ","
            ).alias("extra_columns"),
            (positions != sort_array(positions)).alias("reordered"),
        )
    )
