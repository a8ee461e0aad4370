"""Parallel record reader for CSV files of any size whose quoted fields may contain line breaks.

Spark's built-in reader either splits at every line break or reads a whole file in one task. This reader divides a
file into line-aligned splits. A split starts either between records or inside a quoted field, so the first pass
computes its ending quote state for both cases. Chaining these results gives each split's actual starting state,
which the second pass uses to read its records.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    last,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthstat.operators.sizing import (
    SizedFrame,
    materialize,
    measure,
    create_small_df,
    spread,
)
from hearthstat.session import distribute_package
from hearthstat.sources.storage import resolve_filesystem, resolve_executor_uri

CSV_FILE_NAME = "certificates.csv"
BYTES_PER_SPLIT = 32 << 20
# A quote still open after this many bytes is treated as unterminated; the rejected record is truncated there.
MAX_RECORD_BYTES = 64 << 20

# Only a quote at the start of a field opens a quoted field. A stray quote elsewhere does not escape line breaks.
_QUOTED_FIELD_TAIL_PATTERN = rb'(?:[^"]++|"")*+"'
_BALANCED_QUOTES_PATTERN = (
    rb'(?:[^"\n]++|(?<![^,\n])"' + _QUOTED_FIELD_TAIL_PATTERN + rb'|(?<=[^,\n])")*+'
)
_RECORD_END_PATTERNS = {
    False: re.compile(_BALANCED_QUOTES_PATTERN + rb"\n?"),
    True: re.compile(_QUOTED_FIELD_TAIL_PATTERN + _BALANCED_QUOTES_PATTERN + rb"\n?"),
}
_FILE_LISTING_SCHEMA = pa.schema(
    {
        "archive_name": "string",
        "csv_path": "string",
        "csv_bytes": "int64",
        "header_line": "string",
    }
)


def read_header(file: BinaryIO) -> str:
    """Return the first non-empty record without any byte-order mark, or an empty string if there is none."""
    _seek_line(file, 0)
    return next(filter(None, _iter_records(file)), b"").decode(errors="replace")


def list_extracted_files(spark: SparkSession, folder: str) -> SizedFrame:
    """The files ``<folder>/<name>/certificates.csv`` as ``csv_records`` takes them, named after ``<name>.zip``.

    Only the folder itself is listed in one process. Executors look inside its subfolders.
    """
    distribute_package(spark)
    location = resolve_executor_uri(spark, folder)
    filesystem, root = resolve_filesystem(location)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    subfolders = create_small_df(
        spark,
        [(entry.base_name,) for entry in entries if not entry.is_file],
        "name string",
    )
    return measure(
        spread(subfolders).mapInArrow(
            partial(_describe_files, location), from_arrow_schema(_FILE_LISTING_SCHEMA)
        )
    )


def read_csv_records(
    files: DataFrame, folder: str, piece_bytes: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Read the files' records as ``archive_name`` and ``line_text``, skipping empty lines and all header rows.

    ``files`` must have ``archive_name``, ``csv_path`` (relative to ``folder``), ``csv_bytes`` and ``header_line``.
    """
    spark = files.sparkSession
    distribute_package(spark)
    location, (total_bytes,) = (
        resolve_executor_uri(spark, folder),
        files.agg(F.sum("csv_bytes")).first(),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // BYTES_PER_SPLIT
    )
    offsets = sequence(lit(0), greatest(col("csv_bytes") - 1, lit(0)), lit(piece_bytes))
    splits = files.select(
        "archive_name", "csv_path", "header_line", explode(offsets).alias("start")
    )

    probe_splits = partial(_probe_split_quote_states, location, piece_bytes)
    schema = splits.schema.toNullable().toDDL()
    later_splits = splits.where("start > 0").repartition(
        num_partitions, "csv_path", "start"
    )
    probed_splits = later_splits.mapInArrow(
        probe_splits, f"{schema}, if_outside boolean, if_inside boolean"
    )
    first_splits = splits.where("start = 0").withColumn("inside", lit(False))
    resolved_splits = first_splits.unionByName(
        materialize(_with_start_quote_state(probed_splits))
    )
    read_splits = partial(_read_splits, location, piece_bytes)
    return resolved_splits.repartition(num_partitions, "csv_path", "start").mapInArrow(
        read_splits, "archive_name string, line_text string"
    )


def _with_start_quote_state(probed_splits: DataFrame) -> DataFrame:
    """Add ``inside``, each split's starting quote state. The previous split resets, preserves or flips the state."""
    running_window = Window.partitionBy("csv_path").orderBy("start")
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    with_parity = probed_splits.withColumn(
        "flipped", count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
    )
    base_state = last(
        when(if_outside == if_inside, if_outside != col("flipped")), ignorenulls=True
    ).over(running_window)
    starts_inside = coalesce(base_state, lit(False)) != col("flipped")
    return with_parity.withColumn("inside", starts_inside).drop(
        "if_outside", "if_inside", "flipped"
    )


def _open_csv(location: str, csv_path: str) -> BinaryIO:
    filesystem, root = resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(f"{root}/{csv_path}"), 1 << 18)


def _seek_line(file: BinaryIO, offset: int) -> int:
    """Seek to the first line that starts at or after ``offset`` and return its position."""
    file.seek(max(offset - 1, 0))
    if offset:
        file.readline()
    elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    return file.tell()


def _seek_split(file: BinaryIO, start: int, piece_bytes: int) -> int:
    """Seek to the first line of a split and return the total length of its lines in bytes."""
    return _seek_line(
        file, min(start + piece_bytes, file.seek(0, io.SEEK_END))
    ) - _seek_line(file, start)


def _ends_inside_quotes(line: bytes, starts_inside: bool) -> bool:
    return (
        not _RECORD_END_PATTERNS[starts_inside].fullmatch(line)
        if b'"' in line
        else starts_inside
    )


def _iter_records(
    file: BinaryIO, remaining_bytes: float = float("inf"), in_quotes: bool = False
) -> Iterator[bytes]:
    """Yield the records that start within the next ``remaining_bytes`` bytes, without their line terminators."""
    while in_quotes and remaining_bytes > 0 and (line := file.readline()):
        remaining_bytes = remaining_bytes - len(line)
        in_quotes = _ends_inside_quotes(line, True)
    while remaining_bytes > 0 and (record := file.readline()):
        if in_quotes := _ends_inside_quotes(record, False):
            record = bytearray(record)
        while (
            in_quotes
            and len(record) < max(MAX_RECORD_BYTES, remaining_bytes)
            and (line := file.readline())
        ):
            record += line
            in_quotes = _ends_inside_quotes(line, True)
        remaining_bytes -= len(record)
        yield record[:-2] if record.endswith(b"\r\n") else record.removesuffix(b"\n")


def _describe_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(location)
    for batch in batches:
        rows = []
        for name in batch["name"].to_pylist():
            path = f"{name}/{CSV_FILE_NAME}"
            if (file_info := filesystem.get_file_info(f"{root}/{path}")).is_file:
                with _open_csv(location, path) as file:
                    rows.append(
                        dict(
                            zip(
                                _FILE_LISTING_SCHEMA.names,
                                (
                                    f"{name}.zip",
                                    path,
                                    file_info.size,
                                    read_header(file),
                                ),
                            )
                        )
                    )
        yield pa.RecordBatch.from_pylist(rows, _FILE_LISTING_SCHEMA)


def _probe_split_quote_states(
    location: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute whether each split starts inside quotes, for both possible starting states of the previous split."""
    for batch in batches:
        end_states = []
        for split in batch.to_pylist():
            with _open_csv(location, split["csv_path"]) as file:
                states = (False, True)
                for line in io.BytesIO(
                    file.read(
                        _seek_split(file, split["start"] - piece_bytes, piece_bytes)
                    )
                ):
                    transitions = {
                        state: _ends_inside_quotes(line, state) for state in set(states)
                    }
                    states = tuple(map(transitions.get, states))
            end_states.append(states)
        for index, name in enumerate(("if_outside", "if_inside")):
            batch = batch.append_column(
                name, pa.array([states[index] for states in end_states], pa.bool_())
            )
        yield batch


def _read_splits(
    location: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        unquoted_header = split["header_line"].encode().replace(b'"', b"")
        with _open_csv(location, split["csv_path"]) as file:
            records = _iter_records(
                file, _seek_split(file, split["start"], piece_bytes), split["inside"]
            )
            data_records = (
                record
                for record in records
                if record and record.replace(b'"', b"") != unquoted_header
            )
            lines = [record.decode(errors="replace") for record in data_records]
        if lines:
            yield pa.record_batch(
                {
                    "archive_name": pa.repeat(split["archive_name"], len(lines)),
                    "line_text": lines,
                }
            )
