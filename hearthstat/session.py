"""Spark session utilities: the checkpoint directory, size thresholds and package distribution to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, NamedTuple

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from hearthstat.sources.files import Folder


class SizeThreshold(NamedTuple):
    """A size threshold at which an operator switches strategy. A Spark config setting overrides the default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


ROWS_PER_TASK = SizeThreshold("spark.hearthstat.rowsPerTask", 500_000)
MAX_WINDOW_ROWS = SizeThreshold("spark.hearthstat.windowRows", 100_000)
MAX_BROADCAST_ROWS = SizeThreshold("spark.hearthstat.broadcastRows", 500_000)
MAX_INLINED_ROWS = SizeThreshold("spark.hearthstat.inlinedRows", 100)
EXAMPLES_PER_TASK = SizeThreshold("spark.hearthstat.examplesPerTask", 30_000)
BOOTSTRAPPED_ROWS = SizeThreshold("spark.hearthstat.bootstrappedRows", 100_000)
SUBSAMPLED_ROWS = SizeThreshold("spark.hearthstat.subsampledRows", 200_000)
FILES_PER_PARTITION = SizeThreshold("spark.hearthstat.filesPerPartition", 200)

MAX_CONCURRENT_JOBS = 12

_setup_lock = threading.RLock()
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults suited to the jobs. Results do not depend on these settings."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("hearthstat").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="hearthstat-")
            )
    return configured_dir or context.getCheckpointDir()


def new_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return a uniquely named folder under the checkpoint directory."""
    return Folder(spark, f"{get_checkpoint_dir(spark)}/hearthstat-{uuid.uuid4().hex}")


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers. The package is shipped only once per Spark application."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _setup_lock:
        submitted_as_archive = not package_dir.is_dir()
        if submitted_as_archive or context in _contexts_with_library:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = new_checkpoint_folder(spark).write("hearthstat.zip", buffer.getvalue())
        context.addPyFile(path.removeprefix("file:"))
        _contexts_with_library.add(context)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
