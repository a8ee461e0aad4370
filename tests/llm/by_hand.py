"""Naive reference implementations of the LLM operators."""

import os
import re
import struct
import zlib
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tests.llm.made_up import nulls_last


def get_vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    hf_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def encode_token_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def token_ids_crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def shingles(text, size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        }
        if words
        else set()
    )


def find_similar_pairs(sets, threshold):
    min_jaccard = Fraction(str(threshold))
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if (overlap := len(set_a & set_b)) and overlap >= min_jaccard * (
            len(set_a) + len(set_b) - overlap
        ):
            yield a, b


def connected_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component), key=nulls_last)
        for component in components
    ]
