"""Utilities for scratch directories, materialization, shipping code to executors and concurrent Spark actions."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deskline.session import concurrent_partition_writers
from deskline.sources.storage import StoragePath

Result = TypeVar("Result")

_SHIPPED_CONTEXTS = weakref.WeakSet()
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a checkpoint subdirectory that is deleted when the active ``scratch_scope`` or the application exits."""
    scratch_dir = (
        StoragePath(spark, get_checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.make_temporary_folder()
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(cleanup)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch directory for trial runs that do not set one."""
    return output_dir or scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialize ``rows`` partitioned by a few boolean columns, so filters on them can use partition pruning."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    with concurrent_partition_writers(spark):
        rows.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors where it is not installed."""
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    # If the package is not a directory, it was already submitted as an archive.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Executors that start later also fetch the archive, so create its directory outside any active scratch scope.
        archive_dir = Context().run(scratch_folder, spark, "code")
        archive_path = (
            StoragePath(spark, archive_dir)
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        archive_path.publish(buffer.getvalue())
        sc.addPyFile(str(archive_path))
    _SHIPPED_CONTEXTS.add(sc)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
