"""Manage a run's output directory: versioned tables, report files and the artifact registry."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from hearthstat.functions.columns import first_match
from hearthstat.operators.digest import content_digest
from hearthstat.operators.sizing import collect_bounded, create_small_df
from hearthstat.session import FILES_PER_PARTITION, new_checkpoint_folder
from hearthstat.sources.files import Folder
from hearthstat.sources.inputs import MissingInputError

log = logging.getLogger(__name__)

REGISTRY_DIR = "registry"
_COMMIT_MARKER = "_complete.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class StoredTable(NamedTuple):
    """A table read from storage, with the commit metadata (``facts``) recorded at write time."""

    frame: DataFrame
    path: str
    facts: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.facts["rows"]


class PendingVersion(NamedTuple):
    """An uncommitted version directory and the metadata to record on commit."""

    path: str
    facts: dict[str, Any]


class Workspace:
    """The single entry point for writing job output.

    Tables are never modified in place. Each write creates a new ``v<number>`` directory and adds a commit
    marker last, and readers use the latest committed version. An interrupted run therefore leaves the
    previous version readable, and a job can read the table it is replacing. Old versions are never deleted;
    expire them with storage lifecycle rules. Only one run may write to a workspace at a time.

    When used as a context manager, the workspace appends pending artifacts to its registry if the
    block succeeds.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, output_dir) if output_dir else new_checkpoint_folder(spark)
        )
        self._artifacts: list[dict[str, Any]] = []

    def __enter__(self) -> Workspace:
        log.info("Writing to %s", self.folder.location)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.append_to_registry()

    @contextmanager
    def new_version(self, name: str) -> Iterator[PendingVersion]:
        """Yield a new version of ``name`` and commit it if the block succeeds."""
        version_dir = f"{name}/v{max(self._version_numbers(name), default=0) + 1:06d}"
        version = PendingVersion(self.folder.path(version_dir), {})
        yield version
        self.folder.write(
            f"{version_dir}/{_COMMIT_MARKER}", json.dumps(version.facts).encode()
        )

    def current_version(self, name: str) -> str | None:
        """Return the directory of the latest committed version, relative to the workspace."""
        version_dirs = (
            f"{name}/v{number:06d}"
            for number in sorted(self._version_numbers(name), reverse=True)
        )
        return next(
            (
                path
                for path in version_dirs
                if self.folder.exists(f"{path}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def _version_numbers(self, name: str) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.folder.children(name))
            if match
        ]

    def _missing(self, name: str) -> MissingInputError:
        return MissingInputError(
            f"{self.folder.path(name)} is missing; run the stage that writes it first."
        )

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> StoredTable:
        """Write a DataFrame of any size to Parquet as a new version of the table.

        The row count and any aggregates in ``metrics`` are observed during the write and saved as commit metadata.
        """
        if partition_by and df.rdd.getNumPartitions() > FILES_PER_PARTITION.of(
            self.spark
        ):
            # Avoid one small file per task per partition. Unlike repartition, rebalance splits skewed partitions.
            df = df.hint("rebalance", *partition_by)
        observation = Observation()
        aggregates = [
            column.alias(metric)
            for metric, column in (metrics | {"rows": count("*")}).items()
        ]
        with self.new_version(name) as version:
            df.observe(observation, *aggregates).write.partitionBy(
                *partition_by
            ).parquet(version.path)
            version.facts.update(observation.get, schema=df.schema.toNullable().toDDL())
        return self.read_table(name)

    def write_divided(
        self, df: DataFrame, tables: Mapping[str, tuple[Column, Sequence[str]]]
    ) -> list[StoredTable]:
        """Split a DataFrame into tables in one pass. ``tables`` maps each name to a filter condition and columns.

        Each row is routed to the first matching table. All data files are stored under the first table's new version.
        """
        conditions, columns = zip(*tables.values())
        routed_df = df.withColumn(
            "table_no",
            first_match((condition, i) for i, condition in enumerate(conditions)),
        )
        observation = Observation()
        counts = [
            count_if(col("table_no") == i).alias(name) for i, name in enumerate(tables)
        ]
        with ExitStack() as stack:
            versions = [stack.enter_context(self.new_version(name)) for name in tables]
            observed_df = routed_df.dropna(subset="table_no").observe(
                observation, *counts
            )
            observed_df.write.partitionBy("table_no").parquet(versions[0].path)
            for i, (name, version) in enumerate(zip(tables, versions)):
                data_dir = self.relative(
                    self.folder.create(
                        f"{self.relative(versions[0].path)}/table_no={i}"
                    )
                )
                schema = df.select(*columns[i]).schema.toNullable().toDDL()
                version.facts.update(
                    rows=observation.get[name], schema=schema, files=data_dir
                )
        return list(map(self.read_table, tables))

    def read_facts(self, name: str) -> dict[str, Any]:
        """Return the current version's commit metadata, with its data directory under ``files``."""
        version_dir = self.current_version(name)
        if version_dir is None:
            raise self._missing(name)
        return {"files": version_dir} | self.read_json(
            f"{version_dir}/{_COMMIT_MARKER}"
        )

    def read_table(self, name: str) -> StoredTable:
        """Read the current version of a table using the schema it was written with."""
        metadata = self.read_facts(name)
        path = self.folder.path(metadata["files"])
        return StoredTable(
            self.spark.read.schema(metadata["schema"]).parquet(path), path, metadata
        )

    def find_table(self, name: str) -> StoredTable | None:
        return self.read_table(name) if self.current_version(name) else None

    def publish_table(
        self, name: str, df: DataFrame, kind: str = "dataset", **metadata: Any
    ) -> StoredTable:
        """Write a table and register it with its content digest."""
        table = self.write_table(name, df, digest=content_digest(df.columns))
        self.register(
            kind, table.path, table.facts["digest"], rows=table.rows, **metadata
        )
        return table

    def publish_report(
        self, name: str, report_df: DataFrame, kind: str = "table", **metadata: Any
    ) -> DataFrame:
        """Write and register a small DataFrame as a single CSV file, and return it without recomputation."""
        records = collect_bounded(report_df)
        buffer = io.StringIO()
        csv.writer(buffer).writerows([report_df.columns, *records])
        self.publish_text(f"reports/{name}.csv", buffer.getvalue(), kind, **metadata)
        return create_small_df(self.spark, records, report_df.schema)

    def publish_text(self, name: str, text: str, kind: str, **metadata: Any) -> str:
        """Write a text file, register it with its SHA-256 digest and return its path."""
        content = text.encode()
        path = self.folder.write(name, content)
        self.register(kind, path, hashlib.sha256(content).hexdigest(), **metadata)
        return path

    def publish_json(self, name: str, document: Any, kind: str, **metadata: Any) -> str:
        return self.publish_text(
            f"reports/{name}.json", json.dumps(document, indent=2), kind, **metadata
        )

    def read_json(self, name: str) -> Any:
        if not self.folder.exists(name):
            raise self._missing(name)
        return json.loads(self.folder.read(name))

    def relative(self, path: str) -> str:
        """Return the path relative to the workspace, so it stays valid if the workspace is moved."""
        return path.removeprefix(f"{self.folder.location}/")

    def register(
        self, kind: str, path: str, digest: str | None, **metadata: Any
    ) -> None:
        """Buffer an artifact entry for the next registry write."""
        self._artifacts.append(
            {
                "timestamp_utc": datetime.now(UTC).isoformat(),
                "kind": kind,
                "path": self.relative(path),
                "sha256": digest,
                "metadata": metadata,
            }
        )

    def noted_paths(self, kind: str, **metadata: Any) -> list[str]:
        """Return the paths of pending artifacts that match the given kind and metadata."""
        matching = (
            entry
            for entry in list(self._artifacts)
            if metadata.items() <= entry["metadata"].items()
        )
        return sorted(entry["path"] for entry in matching if entry["kind"] == kind)

    def append_to_registry(self, batch_id: str | None = None) -> None:
        """Flush pending artifacts to a new JSON Lines file in the registry, leaving other files unchanged.

        Pass a ``batch_id`` for work that may be retried, so that a retry does not create duplicate entries.
        """
        artifacts, self._artifacts = self._artifacts, []
        if artifacts:
            lines = "".join(f"{json.dumps(artifact)}\n" for artifact in artifacts)
            self.folder.write(
                f"{REGISTRY_DIR}/{batch_id or uuid.uuid4().hex}.jsonl", lines.encode()
            )

    def registry_lines(self) -> DataFrame:
        """Read the registry's raw lines as ``line_id`` and ``line_text``."""
        if not self.folder.exists(REGISTRY_DIR):
            raise MissingInputError(
                f"Nothing has been registered in {self.folder.location} yet."
            )
        lines_df = self.spark.read.text(self.folder.path(REGISTRY_DIR))
        return lines_df.select(
            monotonically_increasing_id().alias("line_id"),
            lines_df.value.alias("line_text"),
        )
