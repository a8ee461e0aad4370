"""A merge-on-read table that supports upserts by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from hearthstat.operators.joins import anti_join
from hearthstat.operators.sizing import SizedFrame, measure, create_small_df
from hearthstat.operators.versions import get_max_row_per_key
from hearthstat.session import FILES_PER_PARTITION
from hearthstat.sources.workspace import Workspace

# Compact a bucket once its changes exceed this fraction of its base rows, which bounds write amplification.
COMPACTION_RATIO = 0.2
# Merge the change segments into a single write once they span more than this many writes.
MAX_CHANGE_WRITES = 32


class BucketSegment(NamedTuple):
    """The rows of one bucket from a single write. Paths are relative to the workspace."""

    write: str
    bucket: int
    rows: int

    @property
    def folder(self) -> str:
        return f"{self.write}/key_bucket={self.bucket}"


class TableManifest(NamedTuple):
    schema: str
    buckets: int
    base: list[BucketSegment]
    changes: list[BucketSegment]


class KeyedTable:
    """A table hash-bucketed by key. Each bucket has base rows and change rows that supersede them by key.

    An upsert appends its changes and compacts only the buckets above the compaction threshold. Data files are
    immutable. A manifest lists the current ones and is committed last, so a failure leaves the previous version intact.
    """

    def __init__(self, workspace: Workspace, name: str, key: str):
        self._workspace, self._key = workspace, key
        self._writes = f"{name}/rows"
        self._states = f"{name}/state"

    def exists(self) -> bool:
        return self._workspace.current_version(self._states) is not None

    def create(self, rows: DataFrame, buckets: int = 16, gather: bool = True) -> None:
        """Write the initial version of the table, which may contain duplicate keys.

        ``gather=False`` skips the shuffle, so each task writes a file per bucket, unless that creates too many files.
        """
        gather = gather or rows.rdd.getNumPartitions() > FILES_PER_PARTITION.of(
            rows.sparkSession
        )
        self._commit(
            TableManifest(
                rows.schema.toNullable().toDDL(),
                buckets,
                self._write(rows, buckets, gather),
                [],
            )
        )

    def read(self) -> DataFrame:
        return self._merged(self._state())

    def put(self, rows: DataFrame) -> None:
        """Upsert ``rows``, each replacing all stored rows with the same key. The operation is idempotent."""
        if not self.exists():
            self.create(rows)
            return
        manifest = self._state()
        if not (new_segments := self._write(rows, manifest.buckets)):
            return
        manifest = self._folded(
            manifest._replace(changes=manifest.changes + new_segments)
        )
        if len({segment.write for segment in manifest.changes}) > MAX_CHANGE_WRITES:
            manifest = manifest._replace(
                changes=self._write(
                    self._latest_changes(manifest).frame, manifest.buckets
                )
            )
        self._commit(manifest)

    def expired_folders(self) -> list[str]:
        """List folders the current manifest does not reference. They can be deleted once no job reads or writes them."""
        manifest = self._state()
        folder = self._workspace.folder
        write_dirs = [
            f"{self._writes}/{version}" for version in folder.children(self._writes)
        ]
        segment_dirs = {
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in folder.children(write_dir)
            if "=" in name
        }
        return sorted(
            map(
                folder.path,
                segment_dirs
                - {segment.folder for segment in manifest.base + manifest.changes},
            )
        )

    def _state(self) -> TableManifest:
        schema, buckets, *segment_lists = map(
            self._workspace.read_facts(self._states).get, TableManifest._fields
        )
        return TableManifest(
            schema,
            buckets,
            *(
                [BucketSegment(*segment) for segment in segments]
                for segments in segment_lists
            ),
        )

    def _commit(self, manifest: TableManifest) -> None:
        with self._workspace.new_version(self._states) as version:
            version.facts.update(manifest._asdict())

    def _write(
        self, rows: DataFrame, buckets: int, gather: bool = True
    ) -> list[BucketSegment]:
        bucketed_df = rows.withColumn(
            "key_bucket", pmod(xxhash64(self._key), lit(buckets))
        )
        observation = Observation()
        bucket_counts = [
            count_if(col("key_bucket") == bucket).alias(str(bucket))
            for bucket in range(buckets)
        ]
        with self._workspace.new_version(self._writes) as version:
            output_df = (
                bucketed_df.hint("rebalance", "key_bucket") if gather else bucketed_df
            )
            output_df.observe(observation, *bucket_counts).write.partitionBy(
                "key_bucket"
            ).parquet(version.path)
        write_dir = self._workspace.relative(version.path)
        return [
            BucketSegment(write_dir, int(bucket), row_count)
            for bucket, row_count in observation.get.items()
            if row_count
        ]

    def _scan(self, schema: str, parts: Iterable[BucketSegment]) -> DataFrame:
        spark = self._workspace.spark
        paths = [self._workspace.folder.path(segment.folder) for segment in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], schema)
        )

    def _latest_changes(self, manifest: TableManifest) -> SizedFrame:
        write_dirs = dict.fromkeys(segment.write for segment in manifest.changes)
        scans = [
            self._scan(
                manifest.schema,
                (segment for segment in manifest.changes if segment.write == write_dir),
            )
            for write_dir in write_dirs
        ]
        if len(scans) == 1:
            return SizedFrame(
                scans[0], sum(segment.rows for segment in manifest.changes)
            )
        indexed_scans = (
            scan.withColumn("_write", lit(index)) for index, scan in enumerate(scans)
        )
        return measure(
            get_max_row_per_key(
                reduce(DataFrame.union, indexed_scans), self._key, ["_write"]
            ).drop("_write")
        )

    def _merged(self, manifest: TableManifest) -> DataFrame:
        base = self._scan(manifest.schema, manifest.base)
        if not manifest.changes:
            return base
        changes = self._latest_changes(manifest)
        unchanged = anti_join(
            base, SizedFrame(changes.frame.select(self._key), changes.rows), self._key
        )
        return unchanged.unionByName(changes.frame).select(*base.columns)

    def _folded(self, manifest: TableManifest) -> TableManifest:
        def needs_compaction(bucket: int) -> bool:
            bucket_manifest = select_buckets({bucket})
            return sum(
                segment.rows for segment in bucket_manifest.changes
            ) > COMPACTION_RATIO * sum(segment.rows for segment in bucket_manifest.base)

        def select_buckets(buckets: set[int]) -> TableManifest:
            return TableManifest(
                *manifest[:2],
                *(
                    [segment for segment in segments if segment.bucket in buckets]
                    for segments in manifest[2:]
                ),
            )

        all_buckets = set(range(manifest.buckets))
        buckets_to_compact = set(filter(needs_compaction, all_buckets))
        if not buckets_to_compact:
            return manifest
        retained = select_buckets(all_buckets - buckets_to_compact)
        return retained._replace(
            base=retained.base
            + self._write(
                self._merged(select_buckets(buckets_to_compact)), manifest.buckets
            )
        )
