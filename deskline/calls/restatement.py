"""Publish the call reports to one table partitioned by day, and restate them for late-arriving records."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from deskline.calls.centre import CallCentre
from deskline.calls.layouts import STANDARD_LAYOUTS, ReportLayout
from deskline.calls.store import MergeOutcome
from deskline.functions.calls import is_menu_device, is_outside_number
from deskline.operators.joins import union_by_name
from deskline.operators.projection import (
    apply_mapping,
    plain_name,
    normalize_column_names,
)
from deskline.operators.sparse_join import mark_join_candidates
from deskline.session import concurrent_partition_writers
from deskline.sources.versioned import NULL_PARTITION, VersionedTable
from deskline.workspace import materialize, materialize_partitioned

_REPORT_DAY_KEY = ["report", "call_day"]


class PublishedReports:
    """All three reports, stored in one table so that they update atomically even if a job is interrupted."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root}/published_reports", "call_day")

    def read(self, layout: ReportLayout) -> DataFrame:
        """Read one of the standard reports, using its display labels as column names."""
        rows = self.table.read().filter(col("report") == layout.title)
        return apply_mapping(
            rows, [(plain_name(label), label) for _, label in layout.columns]
        )

    def publish(self, centre: CallCentre) -> None:
        self.table.overwrite(_build_report_rows(centre))

    def restate(
        self,
        centre: CallCentre,
        merge_outcome: MergeOutcome | None = None,
        only_merged: bool = False,
    ) -> DataFrame:
        """Update the reports to match ``centre`` and return the before, after, added and withdrawn row counts.

        Only partitions with changed rows are replaced. ``merge_outcome`` holds the record changes from the last
        merge. It avoids shuffling unchanged rows and never affects the result. With ``only_merged``, the caller
        guarantees that nothing else has changed since the reports were published, which skips recomputing them.
        """
        changes = self._changes(centre, merge_outcome, only_merged)
        if changed_days := self.table.partitions_of(changes):
            self._apply(changes, changed_days)

        delta, zero = col("gained"), lit(0)
        change_counts = changes.withColumns(
            {"n_added": greatest(delta, zero), "n_withdrawn": greatest(-delta, zero)}
        )
        current_rows = self.table.read().withColumn("n_after", lit(1))
        count_columns = ("n_after", "n_added", "n_withdrawn")
        sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
        counts = (
            union_by_name([current_rows, change_counts])
            .groupBy(*_REPORT_DAY_KEY)
            .agg(*sum_exprs)
        )
        return materialize(
            counts.selectExpr(
                *_REPORT_DAY_KEY,
                "n_after - n_added + n_withdrawn AS n_before",
                *count_columns,
            )
        )

    def _changes(
        self, centre: CallCentre, merge_outcome: MergeOutcome | None, only_merged: bool
    ) -> DataFrame:
        """Return the rows whose target and published counts differ, with the signed difference in ``gained``.

        Expected deltas are derived from the merged records. Daily checksums over all rows detect any other changes,
        such as those from an interrupted run or a corrected roster. Mismatched days are compared row by row.
        """
        if merge_outcome:
            delta_centre = _partition_by_report(
                replace(centre, records=_build_signed_deltas(*merge_outcome))
            )
        else:
            delta_centre = replace(
                centre, records=centre.records.limit(0).withColumn("gained", lit(0))
            )
        expected_deltas = materialize(
            _sum_deltas(_build_report_rows(delta_centre, "gained"))
        )
        if only_merged:
            return expected_deltas

        target_rows = _build_report_rows(centre)
        residual = _build_signed_deltas(target_rows, self.table.read()).unionByName(
            expected_deltas.withColumn("gained", -col("gained"))
        )
        checksum = F.sum(
            _row_hash(target_rows.columns).cast("decimal(20)") * col("gained")
        ).alias("checksum")
        mismatched_days = self.table.partitions_of(
            residual.groupBy("call_day").agg(checksum).filter("checksum != 0")
        )
        if not mismatched_days:
            return expected_deltas
        is_mismatched = col("call_day").isin(mismatched_days)
        actual_deltas = materialize(
            _sum_deltas(
                _build_signed_deltas(
                    target_rows.filter(is_mismatched), self.table.read(mismatched_days)
                )
            )
        )
        return actual_deltas.unionByName(expected_deltas.filter(~is_mismatched))

    def _apply(self, changes: DataFrame, days: list[date]) -> None:
        """Rewrite the partitions for ``days`` with ``changes`` applied, without shuffling unchanged rows.

        Hashes only identify candidates for deletion. The same pass stages those rows in the null partition,
        and they are then compared on all columns.
        """
        stored = self.table.read(days)
        row_hash = _row_hash(stored.columns).alias("row_hash")
        delete_hashes = materialize(
            changes.filter("gained < 0").select(row_hash).distinct()
        )
        flagged = mark_join_candidates(
            stored.select("*", row_hash), delete_hashes, ["row_hash"], "touched"
        )
        staged = flagged.withColumn(
            "call_day", when(~col("touched"), col("call_day"))
        ).select(*stored.columns)
        with self.table.transaction() as txn, concurrent_partition_writers(
            stored.sparkSession
        ):
            txn.replace(days, staged, regroup=False)
            delete_candidates = _with_call_day(txn.read([NULL_PARTITION]))
            row_counts = _sum_deltas(
                delete_candidates.withColumn("gained", lit(1)).unionByName(
                    changes.filter("gained < 0")
                )
            )
            row_counts = row_counts.unionByName(changes.filter("gained > 0"))
            exploded_rows = row_counts.withColumn(
                "gained", explode(sequence(lit(1), "gained"))
            ).drop("gained")
            txn.replace([NULL_PARTITION], exploded_rows)


def _partition_by_report(centre: CallCentre) -> CallCentre:
    """Materialize the records that may appear in a report, partitioned so each report reads only its candidates."""
    is_external_caller = is_outside_number(col("callingpartynumber"), centre.rules)
    predicates = {
        "for_ivr": is_external_caller
        & is_menu_device(col("destdevicename"), centre.rules),
        "for_inbound": is_external_caller,
        "for_outbound": is_outside_number(col("finalcalledpartynumber"), centre.rules),
    }
    flagged = centre.records.withColumns(
        {flag: predicate.eqNullSafe(True) for flag, predicate in predicates.items()}
    )
    candidates = flagged.filter(" OR ".join(predicates)).drop(
        "pkid", "origin", "fingerprint", "source_file"
    )
    return replace(centre, records=materialize_partitioned(candidates, *predicates))


def _filter_to_report(centre: CallCentre, layout: ReportLayout) -> CallCentre:
    """Filter the records to one report's candidates if they are partitioned by report."""
    flag = f"for_{layout.kind}"
    return (
        replace(centre, records=centre.records.filter(flag))
        if flag in centre.records.columns
        else centre
    )


def _build_report_rows(centre: CallCentre, *extra_columns: str) -> DataFrame:
    """Union the rows of all three reports, passing ``extra_columns`` through from the source records."""
    layouts = [
        replace(layout, columns=(*layout.columns, *zip(extra_columns, extra_columns)))
        for layout in STANDARD_LAYOUTS
    ]
    reports = {
        layout.title: _filter_to_report(centre, layout).report(layout.unsorted())
        for layout in layouts
    }
    rows = union_by_name(
        normalize_column_names(report).withColumn("report", lit(title))
        for title, report in reports.items()
    )
    return _with_call_day(rows)


def _with_call_day(df: DataFrame) -> DataFrame:
    return df.withColumn("call_day", to_date("fecha", "dd/MM/yyyy"))


def _build_signed_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("gained", lit(1)).unionByName(
        removed.withColumn("gained", lit(-1))
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum ``gained`` across identical rows and drop the rows that net to zero."""
    return (
        deltas.groupBy(*deltas.drop("gained").columns)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained != 0")
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
