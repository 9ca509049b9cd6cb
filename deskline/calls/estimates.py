"""Single-pass approximate aggregations using mergeable sketches, whose size is independent of call volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    zeroifnull,
)

from deskline.calls.legs import drop_type_rows
from deskline.functions.calls import is_outside_number
from deskline.functions.clock import seconds_to_date, format_month
from deskline.operators.joins import union_by_name
from deskline.settings import CALL_RULES, CallRules
from deskline.sources.schemas import RECORD_COLUMNS
from deskline.sources.tables import create_local_df

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Table-wide sketches are pre-aggregated into this many groups so that no single task merges them all.
_MERGE_GROUPS = 64
_COLUMNS_PER_SCAN = 17


def build_daily_caller_sketches(ivr_calls: DataFrame) -> DataFrame:
    """Return the exact number of ``calls`` and a HyperLogLog ``sketch`` of the callers for each ``call_day``."""
    return ivr_calls.groupBy(seconds_to_date(col("call_second")).alias("call_day")).agg(
        count("*").alias("calls"),
        hll_sketch_agg("number", _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_callers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into call counts and approximate distinct callers by day, by month and overall."""
    periods_expr = """stack(3,
        'day', string(call_day), 'month', left(string(call_day), 7), 'all', 'all'
    ) AS (grain, period)"""
    return (
        daily_sketches.selectExpr(periods_expr, "calls", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("calls").alias("calls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("callers"),
        )
    )


def estimate_call_time_quantiles(
    inbound_calls: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate monthly ring and talk time percentiles for answered calls, with a rank error of 1/accuracy."""
    month = format_month(seconds_to_date(col("call_second"))).alias("call_month")
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        inbound_calls.filter("answered")
        .select(
            month,
            expr(
                "stack(2, 'ring', ring_seconds, 'talk', talk_seconds) AS (measure, seconds)"
            ),
        )
        .filter(isnotnull("seconds"))
        .groupBy("call_month", "measure")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("at"),
        )
        .select("*", explode("at").alias("pct", "seconds"))
        .select("call_month", "measure", "pct", "n_values", "seconds")
    )


def find_frequent_callers(
    records: DataFrame, min_share: float = 0.001, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Return external callers with at least ``min_share`` of all external legs, and their approximate leg counts.

    The frequent-items sketch never undercounts, and overcounts by less than 0.35 * ``min_share`` of all legs.
    No heavy hitter is missed, and no number with a share below 0.65 * ``min_share`` is reported.
    """
    max_items_tracked = round(10 / min_share)
    top_k = round(2 / min_share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        drop_type_rows(records)
        .filter(is_outside_number(col("callingpartynumber"), rules))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(
                f"approx_top_k_accumulate(callingpartynumber, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("legs"),
        )
        # Group by a constant: a global aggregate needs an empty sketch from each empty task, which Spark cannot emit.
        .groupBy(lit(True))
        .agg(expr(top_k_expr).alias("frequent"), F.sum("legs").alias("n_total"))
        .select(inline("frequent").alias("callingpartynumber", "n_legs"), "n_total")
        .filter(col("n_legs") / col("n_total") >= min_share)
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count of each raw column.

    Columns are profiled in small batches. Each is still read from Parquet only once, and this takes
    about half as long as a single aggregation over all 129.
    """
    grouped = drop_type_rows(records).groupBy(spark_partition_id() % _MERGE_GROUPS)

    def profile_batch(column_names: tuple[str, ...]) -> DataFrame:
        summary_exprs = ", ".join(
            f"struct('{name}' AS column_name, count(*) - count({name}) AS nulls, "
            f"max(length({name})) AS length, hll_sketch_agg(xxhash64({name}), {_REGISTER_BITS}) AS sketch)"
            for name in column_names
        )
        return grouped.agg(expr(f"array({summary_exprs}) AS summaries")).selectExpr(
            "inline(summaries)"
        )

    batch_starts = range(0, len(RECORD_COLUMNS), _COLUMNS_PER_SCAN)
    profiles = [
        profile_batch(RECORD_COLUMNS[start : start + _COLUMNS_PER_SCAN])
        for start in batch_starts
    ]
    column_names_df = create_local_df(
        records.sparkSession, zip(RECORD_COLUMNS), "column_name string"
    )
    # Null is hashed like any other value, so subtract it from the distinct count when present.
    distinct_count = expr(
        "hll_sketch_estimate(hll_union_agg(sketch)) - if(sum(nulls) > 0, 1, 0)"
    )
    return (
        union_by_name([*profiles, column_names_df])
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("nulls")).alias("n_null"),
            F.max("length").alias("max_length"),
            distinct_count.alias("n_distinct"),
        )
    )
