"""Extract downloaded zip archives on the executors."""

from __future__ import annotations

import hashlib
import io
import json
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthstat.operators.sizing import spread
from hearthstat.session import distribute_package
from hearthstat.sources.csv_records import CSV_FILE_NAME, read_header
from hearthstat.sources.storage import resolve_filesystem, resolve_executor_uri

OK = "ok"
BAD_ZIP = "bad_zip"
NO_CERTIFICATES = "no_certificates"

_COMPLETION_MARKER = "_receipt.json"
_CHUNK_BYTES = 1 << 20
_MAX_FOLDER_NAME_LENGTH = 200
# All exceptions the standard library raises for a corrupt, encrypted or unsupported archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _UnusableArchiveError(Exception):
    """Raised with a status code when no certificates can be extracted from an archive."""


class ExtractionResult(NamedTuple):
    status: str
    csv_bytes: int | None = None
    csv_sha256: str | None = None
    n_lines: int | None = None
    header_line: str | None = None
    csv_path: str | None = None


EXTRACTION_RESULT_SCHEMA = (
    "archive_name string, status string, csv_bytes bigint, csv_sha256 string, n_lines bigint, "
    "header_line string, csv_path string"
)


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's zip files as ``archive_name`` and ``zip_bytes``. Spark limits each file to 2 GB."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    )
    return files_df.select(
        col("_metadata.file_name").alias("archive_name"),
        col("content").alias("zip_bytes"),
    )


def unpack(downloads_df: DataFrame, target: str) -> DataFrame:
    """Extract certificates to ``<target>/<archive name>/`` and return one ``ExtractionResult`` row per archive.

    ``target`` must be a URI that all executors can write to. Each archive is decompressed once, to a temporary
    file that is moved into place only if all checksums pass. The completion marker is written last. Archives
    whose SHA-256 matches their marker are skipped, so reruns and task retries do not repeat completed work.
    """
    distribute_package(downloads_df.sparkSession)
    archives_df = spread(downloads_df.select("archive_name", "zip_bytes"))
    return archives_df.mapInPandas(
        partial(
            _extract_archive_batches,
            resolve_executor_uri(downloads_df.sparkSession, target),
        ),
        EXTRACTION_RESULT_SCHEMA,
    )


def to_safe_folder_name(archive_name: str) -> str:
    """Encode the name as a single path segment that prevents path traversal and is not hidden from Spark."""
    name = quote(archive_name, safe="").replace("~", "%7E").replace("%", "~")
    if name[:1] in "._" or len(name) > _MAX_FOLDER_NAME_LENGTH:
        return f"~{name[:100]}~{hashlib.sha256(name.encode()).hexdigest()}"
    return name


def _extract_archive_batches(
    target: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    filesystem, root = resolve_filesystem(target)
    for batch in batches:
        rows = [
            (name, *_extract_archive(filesystem, root, name, zip_bytes))
            for name, zip_bytes in batch.itertuples(index=False)
        ]
        yield pd.DataFrame(
            rows, columns=["archive_name", *ExtractionResult._fields], dtype=object
        )


def _extract_archive(
    filesystem: fs.FileSystem, root: str, archive_name: str, zip_bytes: bytes
) -> ExtractionResult:
    folder = to_safe_folder_name(archive_name)
    zip_sha256 = hashlib.sha256(zip_bytes).hexdigest()
    marker_path = f"{root}/{folder}/{_COMPLETION_MARKER}"
    if filesystem.get_file_info(marker_path).is_file:
        with filesystem.open_input_stream(marker_path) as stream:
            cached_result = json.loads(stream.read())
        if cached_result.pop("zip_sha256") == zip_sha256:
            return ExtractionResult(**cached_result)

    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    digest, n_bytes, n_lines = hashlib.sha256(), 0, 0
    try:
        with filesystem.open_output_stream(temp_path) as sink:
            for chunk in _iter_line_chunks(zip_bytes):
                sink.write(chunk)
                digest.update(chunk)
                lines = chunk.replace(b"\r\n", b"\n").split(b"\n")[
                    0 if n_bytes else 1 :
                ]
                n_bytes, n_lines = n_bytes + len(chunk), n_lines + len(
                    lines
                ) - lines.count(b"")
    except _UnusableArchiveError as exc:
        filesystem.delete_file(temp_path)
        return ExtractionResult(*exc.args)

    with io.BufferedReader(filesystem.open_input_file(temp_path)) as file:
        result = ExtractionResult(
            OK,
            n_bytes,
            digest.hexdigest(),
            n_lines,
            read_header(file),
            f"{folder}/{CSV_FILE_NAME}",
        )
    filesystem.create_dir(f"{root}/{folder}")
    filesystem.move(temp_path, f"{root}/{result.csv_path}")
    with filesystem.open_output_stream(temp_path) as sink:
        sink.write(json.dumps(result._asdict() | {"zip_sha256": zip_sha256}).encode())
    filesystem.move(temp_path, marker_path)
    return result


def _iter_line_chunks(zip_bytes: bytes) -> Iterator[bytes]:
    """Yield the certificates CSV in line-aligned chunks. Every member is read in full to verify its checksum."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            csv_entry = archive.NameToInfo.get(CSV_FILE_NAME)
            for entry in archive.infolist():
                with archive.open(entry) as member:
                    while chunk := member.read(_CHUNK_BYTES):
                        if entry is csv_entry:
                            yield chunk + member.readline()
    except _CORRUPT_ARCHIVE_ERRORS:
        raise _UnusableArchiveError(BAD_ZIP) from None
    if csv_entry is None:
        raise _UnusableArchiveError(NO_CERTIFICATES)
