"""Binary token id files with Elias-Fano encoded document boundaries.

A folder contains ``*.tok`` files and a Parquet ``manifest`` listing each file and its offset in the global token
stream. The file layout is (little-endian):

    header      see ``_HEADER``
    token ids   concatenated token ids of all documents, 2 or 4 bytes each; suitable for memory mapping
    boundaries  Elias-Fano: each document's start offset in the token ids, plus the end offset of the last one
    doc ids     Elias-Fano: each document id minus the first; documents with a null id precede these and have no entry
"""

from __future__ import annotations

import bisect
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from hearthstat.llm.batches import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    lengths_to_offsets,
    pack,
    split_batches,
    run_boundaries,
)
from hearthstat.llm.elias_fano import EliasFano
from hearthstat.llm.records import text_or_empty
from hearthstat.llm.tokens import Vocabulary, token_checksums
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import measure
from hearthstat.sources.files import Folder
from hearthstat.sources.storage import resolve_filesystem, resolve_executor_uri

MANIFEST = "manifest"

_MAGIC = b"HSTOKEF1"
# Fields: magic, bytes per token id, null doc id count, first doc id, token count, boundary bytes, doc id bytes.
_HEADER = struct.Struct("<8sIIqQII")


def write_token_files(
    docs_df: DataFrame, folder: str, vocabulary: Vocabulary, file_tokens: int = 1 << 25
) -> None:
    """Tokenize each text without truncation and write the token ids to a new folder in ascending ``doc_id`` order.

    Each task writes one range of document ids and rolls over to a new file once it reaches ``file_tokens`` tokens.
    File names are unique per task attempt, and files are only committed by the manifest, which is written last, so a
    failed or retried task leaves at most orphan files. Raises ``FileExistsError`` if the folder already has a manifest.

    Null or empty text encodes to just the end-of-text token, and documents are never split across files. Null ids sort
    first, and rows with duplicate ids are all written, ordered by text hash. Other columns are ignored.
    """
    target = Folder(
        docs_df.sparkSession, resolve_executor_uri(docs_df.sparkSession, folder)
    )
    if target.exists(MANIFEST):
        raise FileExistsError(f"{target.location} already holds token files.")
    target.create("")
    sort_keys = ["doc_id", "text_hash"]
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_df = (
        texts_df.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = map_batches(
        sorted_df,
        partial(
            _write_partition_files,
            folder=target.location,
            vocabulary=vocabulary,
            file_tokens=file_tokens,
        ),
        "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    written_files = measure(files_df.withColumn("place", monotonically_increasing_id()))
    cumulative_df = running_totals(
        written_files, {"tokens": col("n_tokens")}, ["place"]
    )
    start_offset = col("running_tokens") - col("n_tokens")
    cumulative_df.select(*files_df.columns, start_offset.alias("start")).write.parquet(
        target.path(MANIFEST)
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, global ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``."""
    source = Folder(spark, folder)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files_df = (
        spark.read.parquet(source.path(MANIFEST))
        .select("file", "start")
        .repartition(num_partitions)
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids binary" if with_ids else ""
    )
    return map_batches(
        files_df,
        partial(_read_files, folder=source.location, with_ids=with_ids),
        schema,
    )


class TokenFile:
    """Random-access reader for the documents in an open token file. Only its two small indexes are held in memory."""

    def __init__(self, stream: BinaryIO):
        (
            magic,
            bytes_per_token,
            self._unnamed,
            self._first_id,
            num_tokens,
            boundary_bytes,
            doc_id_bytes,
        ) = _HEADER.unpack(stream.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("This is not a token file.")
        self._stream = stream
        self.dtype = np.dtype(f"<u{bytes_per_token}")
        indexes = self._read(
            _HEADER.size + num_tokens * bytes_per_token, boundary_bytes + doc_id_bytes
        )
        self.boundaries = EliasFano.from_bytes(indexes[:boundary_bytes])
        self._id_steps = EliasFano.from_bytes(indexes[boundary_bytes:])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids_between(self.boundaries[index], self.boundaries[index + 1])

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this ``doc_id``, or None if there is no match."""
        relative_id = doc_id - self._first_id
        index = bisect.bisect_left(self._id_steps, relative_id)
        return (
            self[self._unnamed + index]
            if index < len(self._id_steps) and self._id_steps[index] == relative_id
            else None
        )

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._id_steps.take(np.arange(len(self._id_steps))).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        bytes_per_token = self.dtype.itemsize
        return np.frombuffer(
            self._read(
                _HEADER.size + start * bytes_per_token, (stop - start) * bytes_per_token
            ),
            self.dtype,
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        content = self._stream.read(size)
        if len(content) < size:
            raise ValueError("The token file is cut short.")
        return content


@contextmanager
def open_token_file(location: str) -> Iterator[TokenFile]:
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        yield TokenFile(stream)


def _write_partition_files(
    batches: Batches, folder: str, vocabulary: Vocabulary, file_tokens: int
):
    buffer, buffered_tokens = [], 0
    for batch in split_batches(batches, "text"):
        token_ids, offsets = vocabulary.encode(batch["text"])
        buffer.append((batch["doc_id"].to_pylist(), token_ids, np.diff(offsets)))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= file_tokens:
            yield _write_file(folder, *zip(*buffer))
            buffer, buffered_tokens = [], 0
    if buffer:
        yield _write_file(folder, *zip(*buffer))


def _write_file(
    folder: str,
    doc_ids: tuple[list, ...],
    token_ids: tuple[np.ndarray, ...],
    lengths: tuple[np.ndarray, ...],
):
    offsets = lengths_to_offsets(np.concatenate(lengths))
    num_docs = len(offsets) - 1
    num_tokens = int(offsets[-1])
    non_null_ids = np.array(
        [doc_id for chunk in doc_ids for doc_id in chunk if doc_id is not None],
        np.int64,
    )
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    boundary_index = EliasFano.encode(offsets).to_bytes()
    doc_id_index = EliasFano.encode(
        (non_null_ids - first_id).view(np.uint64)
    ).to_bytes()
    section_sizes = (num_tokens, len(boundary_index), len(doc_id_index))
    header = _HEADER.pack(
        _MAGIC,
        token_ids[0].itemsize,
        num_docs - len(non_null_ids),
        first_id,
        *section_sizes,
    )

    filename = f"from-{first_id:015d}-{uuid.uuid4().hex}.tok"
    filesystem, path = resolve_filesystem(f"{folder}/{filename}")
    with filesystem.open_output_stream(path) as stream:
        for chunk in (header, *token_ids, boundary_index, doc_id_index):
            stream.write(chunk)
    return [filename], [doc_ids[0][0]], [doc_ids[-1][-1]], [num_docs], [num_tokens]


def _read_files(batches: Batches, folder: str, with_ids: bool):
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_token_file(f"{folder}/{entry['file']}") as file:
            doc_ids, offsets = file.doc_ids(), file.boundaries.take(
                np.arange(len(file) + 1)
            ).astype(np.int64)
            for start, stop in pairwise(
                run_boundaries(offsets[1:] * file.dtype.itemsize // CHUNK_BYTES)
            ):
                token_ids, local_offsets = (
                    file.ids_between(offsets[start], offsets[stop]),
                    offsets[start : stop + 1] - offsets[start],
                )
                global_offsets = entry["start"] + offsets[start:stop]
                columns = [
                    doc_ids[start:stop],
                    global_offsets,
                    np.diff(local_offsets),
                    token_checksums(token_ids, local_offsets),
                ]
                yield (
                    [*columns, pack(token_ids, local_offsets)] if with_ids else columns
                )
