"""A checksum of a table's content that is independent of row order and file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, sha2

from hearthstat.functions.columns import row_hash

_HASH_SEEDS = (1, 2)


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that computes a 64-character hex digest of these columns over all rows.

    Each row is hashed to 128 bits and the hashes are summed. A sum allows partial aggregation before the shuffle
    and, unlike XOR, does not cancel out duplicate rows. The digest detects accidental changes, not tampering.
    """
    hash_sums = [
        F.sum(row_hash(columns, seed).cast("decimal(38, 0)")) for seed in _HASH_SEEDS
    ]
    return sha2(concat_ws("|", lit(",".join(columns)), count("*"), *hash_sums), 256)
