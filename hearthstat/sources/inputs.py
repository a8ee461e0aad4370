"""Readers for the input tables: the certificate register, its feed and archives, and the lookup tables."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.digest import content_digest
from hearthstat.schema import INPUT_SCHEMAS, to_ddl
from hearthstat.sources.files import Folder


class MissingInputError(FileNotFoundError):
    """Raised when a table or file required by a job does not exist."""


@dataclass(frozen=True)
class InputTables:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a schema inference job."""
        self.require(name)
        return self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def certificates(self) -> DataFrame:
        return self.table("certificates")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's files as a stream, in arrival order."""
        self.require(name)
        reader = self.spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A non-glob path must be a directory. A glob with one alternative can also match a single file.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.data_dir))
        return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")

    def missing(self, *names: str) -> list[str]:
        folder = Folder(self.spark, self.data_dir)
        return [name for name in names if not folder.exists(f"{name}.parquet")]

    def require(self, *names: str) -> None:
        if missing := self.missing(*names):
            raise MissingInputError(
                f"Input tables missing from {self.data_dir}: {', '.join(missing)}"
            )

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes when a table file is added, removed or rewritten. Reads only file metadata."""
        if not names:
            return hashlib.sha256().hexdigest()
        self.require(*names)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_metadata = reader.load([self.path(name) for name in names]).drop("content")
        return file_metadata.agg(content_digest(file_metadata.columns)).first()[0]
