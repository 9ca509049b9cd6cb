"""Recursive file listing on the executors. Unlike Spark's file sources, it never skips files based on their names."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from deskline.sources.storage import StoragePath
from deskline.sources.tables import create_local_df
from deskline.workspace import materialize, ship_package

LISTING_SCHEMA = "file_path string, length long, modified long"

_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)


def get_arrow_file_system(root: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop path (local, HDFS, S3, GCS or Azure), for Python tasks."""
    if root.startswith("file:"):
        return fs.SubTreeFileSystem(root.removeprefix("file:"), fs.LocalFileSystem())
    file_system, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(base_path, file_system)


def list_tree(
    spark: SparkSession, root: str, folder: str = "", folders_per_task: int = 2000
) -> DataFrame:
    """Recursively list the files in ``folder`` under ``root``: root-relative ``file_path``, length and modification time.

    Each task descends into at most ``folders_per_task`` subdirectories. The rest are repartitioned for another pass,
    so a wide tree is listed in parallel and no listing is collected to the driver. A missing root raises
    ``FileNotFoundError``; a missing folder yields no files.
    """
    root_path = StoragePath(spark, root)
    if not root_path.exists():
        raise FileNotFoundError(root)
    ship_package(spark)
    list_partition = partial(
        _walk_folders, root=str(root_path), allowance=folders_per_task
    )
    folders_df = create_local_df(spark, [(folder,)], "file_path string")
    listings = []
    while not (listings and listings[-1].filter("length IS NULL").isEmpty()):
        listings.append(
            materialize(folders_df.mapInArrow(list_partition, LISTING_SCHEMA))
        )
        folders_df = (
            listings[-1]
            .filter("length IS NULL")
            .repartition(spark.sparkContext.defaultParallelism, "file_path")
        )
    return reduce(DataFrame.union, listings).filter("length IS NOT NULL")


def _walk_folders(
    batches: Iterator[pa.RecordBatch], root: str, allowance: int
) -> Iterator[pa.RecordBatch]:
    """List the given directories and up to ``allowance`` subdirectories. Deferred directories have a null length."""
    file_system = get_arrow_file_system(root)
    entries = []
    pending_folders = [
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ]
    while pending_folders:
        for entry in file_system.get_file_info(
            fs.FileSelector(pending_folders.pop(), allow_not_found=True)
        ):
            if entry.is_file:
                entries.append(
                    {
                        "file_path": entry.path,
                        "length": entry.size,
                        "modified": entry.mtime_ns or 0,
                    }
                )
            elif entry.type == fs.FileType.Directory and allowance:
                pending_folders.append(entry.path)
                allowance -= 1
            elif entry.type == fs.FileType.Directory:
                entries.append({"file_path": entry.path})
        if len(entries) > 10_000 or not pending_folders:
            yield pa.RecordBatch.from_pylist(entries, _LISTING_ARROW_SCHEMA)
            entries = []
