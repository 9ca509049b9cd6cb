"""Skew-tolerant self-join on equal keys. No task holds more than two pages at a time, even for hot keys."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from deskline.llm.batches import (
    BATCH_BYTES_CONF,
    Columns,
    ddl_to_arrow_schema,
    build_record_batch,
)
from deskline.session import overridden
from deskline.workspace import materialize, ship_package

Page = dict[str, np.ndarray]

_RUN_COLUMNS = "run_key long, run long, summary array<long>, members binary"


@dataclass(frozen=True)
class PagedSelfJoin:
    """Self-join of entries (rows of non-null integers) on their ``key`` column.

    Entries are sorted by the SQL expressions in ``order``, which must increase with the key, and split into pages.
    Range partitioning on ``order`` and ``tie_breakers`` distributes hot keys evenly. ``match`` returns the matches
    among rows with equal keys in one sorted page, using the schema ``result_ddl``. Only a page's first and last key
    can span other pages. These boundary runs are stored with a ``summary``; each pair of runs with the same key is
    then matched as a single page unless ``may_match`` prunes it.

    The output may contain duplicate matches.
    """

    order: tuple[str, ...]
    match: Callable[[Page], Columns]
    result_ddl: str
    summary: Callable[[Page], list[int]]
    may_match: Callable[[Column, Column], Column]
    page_rows: int
    tie_breakers: tuple[str, ...] = ()

    def run(self, entries: DataFrame) -> DataFrame:
        ship_package(entries.sparkSession)
        sort_cols = list(map(expr, self.order))
        sorted_entries = entries.repartitionByRange(
            *sort_cols, *self.tie_breakers
        ).sortWithinPartitions(*sort_cols)
        # Entries are small and fixed-width. This value makes Spark skip the batch size check after every row.
        with overridden(entries.sparkSession, BATCH_BYTES_CONF, 2**31 - 1):
            page_results = materialize(self._within_pages(sorted_entries))
        cross_page_matches = self._across_pages(
            page_results.filter(col("run").isNotNull()), entries.columns
        )
        return (
            page_results.filter(col("run").isNull())
            .select(*cross_page_matches.columns)
            .union(cross_page_matches)
        )

    def _within_pages(self, entries: DataFrame) -> DataFrame:
        """Return the matches within each page, plus the page-boundary runs as rows with a non-null ``run``."""
        ddl = f"{self.result_ddl}, {_RUN_COLUMNS}"
        schema = ddl_to_arrow_schema(ddl)

        def pad_with_nulls(columns: Columns) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return build_record_batch(
                {
                    **{field.name: pa.nulls(size, field.type) for field in schema},
                    **columns,
                },
                schema,
            )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            run_id = TaskContext.get().partitionId() << 32
            for page, boundary_keys in _iter_pages(batches, self.page_rows):
                yield pad_with_nulls(self.match(page))
                for key in sorted(boundary_keys):
                    run = {
                        name: values[page["key"] == key]
                        for name, values in page.items()
                    }
                    members = np.array(list(run.values()), np.int64).tobytes()
                    summary = self.summary(run)
                    yield pad_with_nulls(
                        {
                            "run_key": [key],
                            "run": [run_id],
                            "summary": [summary],
                            "members": [members],
                        }
                    )
                    run_id += 1

        return entries.mapInArrow(scan_partition, ddl)

    def _across_pages(self, runs: DataFrame, names: list[str]) -> DataFrame:
        schema = ddl_to_arrow_schema(self.result_ddl)

        def match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(*batch.columns):
                    members = np.hstack(
                        [
                            np.frombuffer(run.as_py(), np.int64).reshape(len(names), -1)
                            for run in pair
                        ]
                    )
                    yield build_record_batch(
                        self.match(dict(zip(names, members))), schema
                    )

        low, high = (
            runs.selectExpr(
                "run_key",
                f"run AS {side}",
                f"summary AS {side}_summary",
                f"members AS {side}_members",
            )
            for side in ("low", "high")
        )
        return (
            low.drop("low_members")
            .join(high.drop("high_members"), "run_key")
            .filter(
                (col("low") < col("high"))
                & self.may_match(col("low_summary"), col("high_summary"))
            )
            .join(low.select("low", "low_members"), "low")
            .join(high.select("high", "high_members"), "high")
            .repartition("low", "high")
            .select("low_members", "high_members")
            .mapInArrow(match_runs, self.result_ddl)
        )


def _iter_pages(
    batches: Iterator[pa.RecordBatch], page_rows: int
) -> Iterator[tuple[Page, set[int]]]:
    """Split sorted rows into pages, at key boundaries if possible. Yield each with the keys that may span pages."""
    buffer, boundary_keys = None, set()
    for batch in filter(len, batches):
        names = batch.schema.names
        rows = np.array([column.to_numpy() for column in batch.columns], np.int64)
        if buffer is None:
            buffer = rows[:, :0]
            boundary_keys = {rows[names.index("key"), 0]}
        buffer = np.hstack([buffer, rows])
        while buffer.shape[1] > page_rows:
            keys = buffer[names.index("key")]
            page_size = np.searchsorted(keys, keys[page_rows]) or page_rows
            split_keys = {keys[page_size - 1]} & {keys[page_size]}
            yield dict(zip(names, buffer[:, :page_size])), boundary_keys | split_keys
            buffer = buffer[:, page_size:]
            boundary_keys = split_keys
    if buffer is not None:
        yield dict(zip(names, buffer)), boundary_keys | {buffer[names.index("key"), -1]}
