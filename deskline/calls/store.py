"""Incremental storage of call records, which the telephone exchanges may deliver more than once."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc_nulls_last,
    floor,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from deskline.calls.audits import parse_folder_date
from deskline.calls.centre import NEEDED_COLUMNS
from deskline.calls.legs import (
    EPOCHS,
    invalid_epoch_columns,
    has_valid_epochs,
    drop_type_rows,
)
from deskline.functions.text import all_matches, is_blank
from deskline.operators.joins import broadcast_if_small, estimate_size_bytes
from deskline.operators.sparse_join import mark_join_candidates, sparse_join
from deskline.session import concurrent_partition_writers
from deskline.sources.call_files import parse_call_files
from deskline.sources.file_tree import LISTING_SCHEMA
from deskline.sources.schemas import RECORD_COLUMNS
from deskline.sources.versioned import NULL_PARTITION, VersionedTable
from deskline.workspace import materialize, materialize_partitioned, run_concurrently

STORED, FROM_FILE = "stored", "file"

_FINGERPRINT = f"xxhash64({', '.join(RECORD_COLUMNS)})"
_STORED_COLUMNS = ("source_file", *RECORD_COLUMNS, "fingerprint", "origin", "period")
# Columns needed to rank the versions of a record and to build the standard reports.
_KEY_FIELDS = ("pkid", "origin", "fingerprint", *NEEDED_COLUMNS["call_records"])
# Each task writes one file per period it contains, so small batches are coalesced to avoid many small files.
_ARRIVAL_BYTES_PER_TASK = 8 * 1024 * 1024
# Spark's task count is a 32-bit integer, and its size estimate is huge when the input size is unknown.
_MAX_TASKS = 2**31 - 1


class MergeOutcome(NamedTuple):
    """The result of a merge: the records ``added`` to the store and the superseded versions ``withdrawn`` from it.

    Both contain only the columns used for version ranking or standard reports, so reading them scans no stored period.
    """

    added: DataFrame
    withdrawn: DataFrame


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, with the ``first_file`` it appeared in and its number of ``copies``.

    Duplicates share an id and epochs, so records that are unique on those columns skip the sort and shuffle. The rest
    are compared on all columns. The fingerprint comes first in the grouping key only to make sorting cheap.
    """
    hashed_df = drop_type_rows(records).withColumn(
        "key_hash", xxhash64("pkid", *EPOCHS)
    )
    duplicate_keys = materialize(
        hashed_df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    flagged_df = mark_join_candidates(
        hashed_df, duplicate_keys, ["key_hash"], "repeated"
    )
    unique_df = flagged_df.filter("NOT repeated").selectExpr(
        *RECORD_COLUMNS, "source_file AS first_file", "1L AS copies"
    )
    return unique_df.unionByName(
        flagged_df.filter("repeated")
        .selectExpr(f"{_FINGERPRINT} AS fingerprint", *RECORD_COLUMNS, "source_file")
        .groupBy("fingerprint", *RECORD_COLUMNS)
        .agg(F.min("source_file").alias("first_file"), count("*").alias("copies"))
        .drop("fingerprint")
    )


class RecordStore:
    """A table of call records, unique by ``pkid``, with a quarantine table for records that cannot be merged.

    Both are partitioned into periods of ``period_days`` by the folder date of the source file. A third table
    tracks the files that have been merged.
    """

    def __init__(self, spark: SparkSession, root: str, period_days: int):
        self.records = VersionedTable(spark, f"{root}/records", "period")
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", "period")
        self.merged_files = VersionedTable(
            spark, f"{root}/merged_files", "lot", f"{LISTING_SCHEMA}, lot int"
        )
        self._period_days = period_days

    @property
    def exists(self) -> bool:
        return self.records.exists and self.quarantine.exists

    def read(self) -> DataFrame:
        return self.records.read().drop("fingerprint", "period")

    def start_from(self, records: DataFrame) -> None:
        """Initialize the store from historical records. Existing tables are left unchanged."""
        quarantine_candidates = (
            records if self.records.exists else self._load(records, STORED)
        )
        if not self.quarantine.exists:
            self.set_aside(quarantine_candidates, STORED)

    def merge_files(self, files: DataFrame, root: str) -> MergeOutcome | None:
        """Parse and merge the listed files that are new or whose size or modification time has changed.

        Files are marked as merged last, so an interrupted run reprocesses them. This is safe: merging is idempotent.
        Returns the result of ``merge``, or None if there are no new or changed files.
        """
        new_files = materialize(
            files.join(
                broadcast_if_small(self.merged_files.read()), files.columns, "left_anti"
            )
        )
        if new_files.isEmpty():
            return None
        parsed_df = parse_call_files(new_files, root).withColumnRenamed(
            "file_path", "source_file"
        )
        incoming_df = materialize_partitioned(
            self._stamped(parsed_df, FROM_FILE).withColumn("usable", _is_mergeable()),
            "usable",
        )
        steps = [
            partial(self.merge, incoming_df.filter("usable"), FROM_FILE),
            partial(self.set_aside, incoming_df.filter("NOT usable"), FROM_FILE),
        ]
        outcome, _ = run_concurrently(files.sparkSession, steps)
        self.merged_files.append(
            new_files.withColumn("lot", lit(self.merged_files.version // 1000))
        )
        return outcome

    def set_aside(self, records: DataFrame, origin: str) -> None:
        """Idempotently quarantine records with a missing id or an invalid epoch, listing their ``bad_columns``."""
        bad_columns = concat(
            all_matches([(is_blank(col("pkid")), "pkid")]), invalid_epoch_columns()
        )
        rejected_df = self._stamped(
            records.filter(~_is_mergeable()), origin
        ).withColumn("bad_columns", bad_columns)
        if self.quarantine.exists:
            existing_keys = (
                self.quarantine.read().select("source_file", "fingerprint").distinct()
            )
            rejected_df = rejected_df.join(
                broadcast_if_small(materialize(existing_keys)),
                existing_keys.columns,
                "left_anti",
            )
        self.quarantine.append(rejected_df)

    def merge(self, records: DataFrame, origin: str) -> MergeOutcome | None:
        """Upsert records in one transaction, keeping the highest-precedence version of each ``pkid``.

        Conflict detection reads only a few stored columns. Only periods with a superseded record are rewritten, by the
        same tasks that read them. The operation is idempotent. Returns None on the initial load.
        """
        if not self.records.exists:
            self._load(records, origin)
            return None

        incoming_df = self._stamped(records.filter(_is_mergeable()), origin)
        id_counts = materialize(_count_by_id_hash(incoming_df))
        matched_df = sparse_join(
            _with_id_hash(self.records.read()), id_counts, ["id_hash"], "left_semi"
        )
        existing_df = materialize(matched_df.select("id_hash", "period", *_KEY_FIELDS))
        conflicts_df = materialize(_find_merge_conflicts(existing_df, incoming_df))
        replaced_keys = conflicts_df.filter("replaced")
        stale_keys = conflicts_df.filter("NOT replaced")
        periods = self.records.partitions_of(replaced_keys)
        retained_df = sparse_join(
            self.records.read(periods), replaced_keys, ["pkid"], "left_anti"
        )
        upserts_df = _stage_duplicate_ids(
            sparse_join(incoming_df, stale_keys, ["pkid"], "left_anti"),
            id_counts.filter("count > 1"),
        )
        n_tasks = estimate_size_bytes(incoming_df) // _ARRIVAL_BYTES_PER_TASK + 1
        staged_df = self._replace(
            periods,
            retained_df.unionByName(upserts_df.coalesce(min(n_tasks, _MAX_TASKS))),
        )

        added_df = upserts_df.filter("period IS NOT NULL").unionByName(
            _select_best_versions(staged_df)
        )
        withdrawn_df = sparse_join(existing_df, replaced_keys, ["pkid"], "left_semi")
        return MergeOutcome(
            added_df.select(*_KEY_FIELDS), withdrawn_df.select(*_KEY_FIELDS)
        )

    def _load(self, records: DataFrame, origin: str) -> DataFrame:
        """Run the initial load with only one full-width scan. Returns the duplicate-id and unmergeable records."""
        versions = self._stamped(records, origin).withColumn(
            "period", when(_is_mergeable(), col("period"))
        )
        duplicate_hashes = materialize(
            _count_by_id_hash(versions.filter(_is_mergeable())).filter("count > 1")
        )
        return self._replace([], _stage_duplicate_ids(versions, duplicate_hashes))

    def _replace(self, periods: list[int], records: DataFrame) -> DataFrame:
        """Clear ``periods`` and write the records without repartitioning them, in one transaction.

        Records with a null period are staged, and only their best mergeable versions are kept. Returns all staged rows.
        """
        with self.records.transaction() as txn, concurrent_partition_writers(
            records.sparkSession
        ):
            txn.replace(periods, records.select(*_STORED_COLUMNS), regroup=False)
            staged_df = txn.read([NULL_PARTITION]).withColumn("period", self._period())
            txn.replace(
                [NULL_PARTITION],
                _select_best_versions(staged_df.filter(_is_mergeable())),
            )
        return staged_df

    def _stamped(self, records: DataFrame, origin: str) -> DataFrame:
        """Add the metadata columns. An existing fingerprint is reused, since computing it reads every record column."""
        fingerprint = (
            "fingerprint" if "fingerprint" in records.columns else _FINGERPRINT
        )
        return (
            drop_type_rows(records)
            .selectExpr("source_file", *RECORD_COLUMNS, f"{fingerprint} AS fingerprint")
            .withColumns({"origin": lit(origin), "period": self._period()})
        )

    def _period(self) -> Column:
        epoch_day = zeroifnull(unix_date(parse_folder_date(col("source_file"))))
        return floor(epoch_day / self._period_days)


def _is_mergeable() -> Column:
    return ~is_blank(col("pkid")) & has_valid_epochs()


def _version_precedence() -> list[Column]:
    """Return the sort keys that rank versions of a record. Higher values take precedence, and nulls rank lowest."""
    return [
        (col("origin") == FROM_FILE).alias("from_file"),
        col("source_file"),
        *[col(name).try_cast("long").alias(name) for name in reversed(EPOCHS)],
        *map(
            col,
            (
                "callingpartynumber",
                "destdevicename",
                "origdevicename",
                "originalcalledpartynumber",
            ),
        ),
        *map(
            col,
            (
                "finalcalledpartynumber",
                "finalcalledpartynumberpartition",
                "fingerprint",
            ),
        ),
    ]


def _find_merge_conflicts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the ``pkid`` and ``period`` of each redelivered stored record, and whether it is ``replaced``."""
    resent_df = sparse_join(
        _with_id_hash(incoming_df),
        existing_df.select("id_hash"),
        ["id_hash"],
        "left_semi",
    )
    best_incoming_df = _select_best_versions(
        resent_df.select("pkid", struct(*_version_precedence()).alias("challenger")),
        "challenger",
    )
    # Force a sort-merge join: these few columns hold most of a record's bytes, so Spark would underestimate and broadcast them.
    joined_df = existing_df.withColumn("holder", struct(*_version_precedence())).join(
        best_incoming_df.hint("merge"), "pkid"
    )
    return joined_df.select(
        "pkid", "period", (col("challenger") > col("holder")).alias("replaced")
    )


def _with_id_hash(records: DataFrame) -> DataFrame:
    return records.withColumn("id_hash", xxhash64("pkid"))


def _count_by_id_hash(versions: DataFrame) -> DataFrame:
    """Return the ``count`` of versions per ``id_hash``. Only the hashes are shuffled."""
    return _with_id_hash(versions).groupBy("id_hash").count()


def _stage_duplicate_ids(versions: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Set the period to null where the id hash is in ``duplicate_hashes``, so the write stages those records.

    False positives may stage a few unique records too. This is harmless, as staged records are compared by full id.
    """
    flagged_df = mark_join_candidates(
        _with_id_hash(versions), duplicate_hashes, ["id_hash"], "repeated"
    )
    return flagged_df.withColumn("period", when(~col("repeated"), col("period"))).drop(
        "id_hash", "repeated"
    )


def _select_best_versions(versions: DataFrame, *order_by: str) -> DataFrame:
    """Return the top-ranked version per ``pkid``. Each task keeps only its own best before the shuffle, avoiding skew."""
    window = Window.partitionBy("pkid").orderBy(
        *map(desc_nulls_last, order_by or _version_precedence())
    )
    return (
        versions.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )
