"""Tokenize full documents with a byte-level BPE vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
import string
import zlib
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hearthstat.llm.batches import pack, unpack

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_REMEMBERED_BYTES = 48 << 20

# Non-ASCII characters that some regex engines treat as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0xFEFF,
]
_ACCENTED_LATIN = range(0xC0, 0x250)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, with its end-of-document token id and the dtype used to store ids."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Vocabulary:
        """Load a ``tokenizers`` file on the driver, falling back to the default vocabulary in ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            np.dtype("<u2" if max_id < 2**16 else "<u4"),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` appended to each text, and the offset of each text.

        Special-token strings are encoded as plain text, so a document cannot inject a special token.
        """
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


def token_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return the CRC-32 of each token sequence, computed over little-endian uint32 regardless of the input dtype."""
    ids_uint32 = ids.astype("<u4")
    return [
        zlib.crc32(ids_uint32[start:stop]) for start, stop in pairwise(offsets.tolist())
    ]


class WordEncoder:
    """Tokenizer wrapper that produces identical ids but caches the encoding of each distinct word.

    With the byte-level pre-tokenizer no token spans a word boundary, so texts can be split into words and encoded
    independently. For any other kind of tokenizer, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _supports_word_splitting(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        boundaries = (
            _word_offsets(data, text_offsets)
            if self._cuts_words
            else np.unique(text_offsets)
        )
        words = pack(data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        return (
            encoded.values.to_numpy(),
            offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache: the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._remember(uncached_words)
        return self._ids.take(cache_indices)

    def _remember(self, words: pa.Array) -> None:
        ids = []
        offsets = [0]
        texts = words.cast(pa.string()).to_pylist()
        for encoding in self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        ):
            ids += encoding.ids
            offsets.append(len(ids))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))]
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return one encoder per Python worker, so its word cache is reused across the worker's tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that are guaranteed to be token boundaries.

    These are the text boundaries, a space after a visible character, both sides of a newline between visible
    characters, and a comma or period after a Latin letter.
    """
    ends_with_visible, ends_with_letter = _build_suffix_tables()
    inner = data[2:-1]
    positions = (
        np.flatnonzero(
            (inner == ord(" "))
            | (inner == ord("\n"))
            | (inner == ord(","))
            | (inner == ord("."))
        )
        + 2
    )
    suffixes = data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
    positions = positions[
        np.where(
            data[positions] <= ord(" "),
            ends_with_visible[suffixes],
            ends_with_letter[suffixes],
        )
    ]
    line_starts = positions[data[positions] == ord("\n")] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[line_starts] = (data[line_starts] > ord(" ")) & (
        data[line_starts] <= ord("~")
    )
    is_boundary[positions] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@functools.cache
def _build_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables marking the two-byte suffixes that always end in a visible character or a letter."""
    last_byte = np.arange(2**16) % 256
    is_visible = last_byte > ord(" ")
    is_letter = np.isin(last_byte, list(string.ascii_letters.encode()))
    is_visible[
        [int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES]
    ] = False
    is_letter[
        [
            int.from_bytes(chr(code).encode())
            for code in _ACCENTED_LATIN
            if chr(code).isalpha()
        ]
    ] = True
    return is_visible, is_letter
