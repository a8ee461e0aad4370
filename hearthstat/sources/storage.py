"""Direct file access from Spark tasks to storage shared by all executors."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from hearthstat.session import get_checkpoint_dir
from hearthstat.sources.files import Folder


def resolve_executor_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder, for use with ``resolve_filesystem``.

    On a cluster, a ``file:`` URI points to each executor's local disk. It is rejected unless the checkpoint
    directory is also a ``file:`` URI, which indicates that the nodes mount a shared file system.
    """
    uri, checkpoint_uri = (
        Folder(spark, path).location for path in (folder, get_checkpoint_dir(spark))
    )
    is_local = spark.sparkContext.master.startswith("local")
    if uri.startswith("file:") and not (is_local or checkpoint_uri.startswith("file:")):
        raise ValueError(f"The executors do not share {uri}.")
    return uri


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or absolute path to a PyArrow file system and a path within it."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
