"""A versioned, partitioned Parquet table with atomic commits.

Each commit writes a new directory, ``write=<id>/<partition>=<value>/``, and then a small version file that
maps each partition to its current directories. Files are never overwritten, so a job that fails at any point
leaves the previous version readable, and a write can safely read the rows it replaces.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskline.operators.projection import select_columns
from deskline.sources.storage import StoragePath, escape_glob
from deskline.workspace import scratch_folder

APPENDS_PER_COMPACTION = 64
# Spark's partition for null values. A transaction may stage rows there, but must clear it before committing.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CompactionFn = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """A single-writer table under ``root``, partitioned by one non-null integer or date column.

    Reading before the first commit returns an empty DataFrame if ``schema`` is given, and raises otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_column: str,
        schema: str | None = None,
    ):
        self._spark = spark
        self._root = StoragePath(spark, root)
        self.partition_column = partition_column
        latest_file = (self._root / "_versions").last_name("v")
        self.version = (
            int(latest_file.removeprefix("v").removesuffix(".json"))
            if latest_file
            else 0
        )
        if self.exists:
            self._state = json.loads(self._version_file(self.version).read_text())
        else:
            schema_json = schema and StructType.fromDDL(schema).jsonValue()
            self._state = {"schema": schema_json, "partitions": {}, "notes": {}}

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        """Metadata that jobs committed along with their data, such as source offsets."""
        return dict(self._state["notes"])

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in ``rows``."""
        return [
            value
            for (value,) in rows.select(self.partition_column).distinct().collect()
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``. Pruned partitions are never listed."""
        if self._state["schema"] is None:
            raise FileNotFoundError(f"there is no table at {self._root}")
        schema = StructType.fromJson(self._state["schema"])
        manifest = self._state["partitions"]
        selected = (
            manifest
            if partitions is None
            else sorted(set(map(str, partitions)) & set(manifest))
        )
        paths = [
            escape_glob(self._folder(write_id, value))
            for value in selected
            for write_id in manifest[value]
        ]
        reader = self._spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", str(self._root))
        return select_columns(reader.parquet(*paths), schema.names)

    def append(
        self, rows: DataFrame, fold: CompactionFn | None = None, **notes
    ) -> None:
        """Add ``rows``. A partition that has had ``APPENDS_PER_COMPACTION`` appends is then compacted."""
        self.replace([], rows, **notes)
        self.compact(APPENDS_PER_COMPACTION, fold)

    def overwrite(self, rows: DataFrame, **notes) -> None:
        self.replace(self._state["partitions"], rows, **notes)

    def replace(
        self, partitions: Iterable, rows: DataFrame, *, regroup: bool = True, **notes
    ) -> None:
        """Clear ``partitions`` and append ``rows`` in a single commit. Other partitions are not rewritten.

        ``regroup`` rebalances the rows into well-sized files per partition, splitting large partitions.
        """
        write_id = uuid.uuid4().hex
        write_dir = self._root / f"write={write_id}"
        output_df = rows.hint("rebalance", self.partition_column) if regroup else rows
        output_df.write.partitionBy(self.partition_column).parquet(str(write_dir))

        replaced = set(map(str, partitions))
        manifest = {
            value: write_ids
            for value, write_ids in self._state["partitions"].items()
            if value not in replaced
        }
        for column, _, value in (name.partition("=") for name in write_dir.names()):
            if column == self.partition_column:
                manifest[value] = [*manifest.get(value, []), write_id]
        state = {
            "schema": self._widened(rows.schema),
            "partitions": manifest,
            "notes": self.notes | notes,
        }
        self._version_file(self.version + 1).publish_text(json.dumps(state))
        self.version, self._state = self.version + 1, state

    @contextmanager
    def transaction(self) -> Iterator["VersionedTable"]:
        """Yield a staged table whose changes are committed as one version if the block exits without error."""
        staged_table = _StagedTable(self)
        yield staged_table
        self._version_file(self.version + 1).publish_text(
            json.dumps(staged_table._state)
        )
        self.version, self._state = self.version + 1, staged_table._state

    def compact(self, min_writes: int = 2, fold: CompactionFn | None = None) -> None:
        """Compact the small files of partitions with at least ``min_writes`` writes, applying ``fold`` if given."""
        fragmented = [
            value
            for value, write_ids in self._state["partitions"].items()
            if len(write_ids) >= min_writes
        ]
        if fragmented:
            df = self.read(fragmented)
            self.replace(fragmented, fold(df) if fold else df)

    def unused_folders(self) -> list[str]:
        """Return the directories that this version does not reference.

        They are safe to delete once no older read or write is still running.
        """
        referenced_ids = {
            write_id
            for write_ids in self._state["partitions"].values()
            for write_id in write_ids
        }
        stored_ids = [
            name.removeprefix("write=")
            for name in self._root.names()
            if name.startswith("write=")
        ]
        return [
            f"{self._root}/write={write_id}"
            for write_id in stored_ids
            if write_id not in referenced_ids
        ]

    def _widened(self, schema: StructType) -> dict:
        """Return the table's schema merged with any new columns from ``schema``."""
        current = (
            StructType.fromJson(self._state["schema"]) if self.exists else StructType()
        )
        return StructType(
            current.fields + [f for f in schema if f.name not in current.names]
        ).jsonValue()

    def _folder(self, write_id: str, partition_value: str) -> str:
        return (
            f"{self._root}/write={write_id}/{self.partition_column}={partition_value}"
        )

    def _version_file(self, version: int) -> StoragePath:
        return self._root / f"_versions/v{version:010d}.json"


class _StagedTable(VersionedTable):
    """Writes data to the table's directory but version files to a scratch directory, hiding them from readers."""

    def __init__(self, table: VersionedTable):
        vars(self).update(vars(table))
        self._versions = StoragePath(self._spark, scratch_folder(self._spark, "draft"))

    def _version_file(self, version: int) -> StoragePath:
        return self._versions / f"v{version}.json"
