"""Exact deduplication using an extendible hash index on shared storage. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    first,
    getbit,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    row_number,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hearthstat.llm.records import (
    ASCII_WHITESPACE,
    identity,
    materialize_to_parquet,
    text_or_empty,
)
from hearthstat.operators.sizing import materialize
from hearthstat.session import new_checkpoint_folder

MAX_DEPTH = 21
ENTRY_OVERHEAD_BYTES = 128
PAGE_TO_BUCKET_RATIO = 2


def text_without_whitespace() -> Column:
    """Return the text as UTF-8 bytes with ASCII whitespace removed. Null is treated as empty."""
    return reduce(
        lambda text, char: replace(text, lit(char)), ASCII_WHITESPACE, text_or_empty()
    ).cast("binary")


def find_exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Index the documents, by default in a new checkpoint folder, and return ``HashIndex.verdicts``."""
    return HashIndex.build(
        docs, folder or new_checkpoint_folder(docs.sparkSession).location
    ).verdicts()


@dataclass(frozen=True)
class HashIndex:
    """An index of the distinct texts in a corpus, stored as the Parquet tables ``directory`` and ``pages``.

    The key is a hash of the content, which is the text with whitespace removed. The directory has one slot for each
    value of the key's lowest ``depth`` bits. A bucket whose distinct texts exceed its capacity is split on the next
    bit, and the directory doubles whenever a local depth would exceed the global depth. Each bucket is processed by
    one task, which chains texts with the same key and compares their bytes, so hash collisions never merge
    different texts.

    Splitting cannot separate duplicates of one text. A bucket that is still oversized gets overflow pages, each
    processed by its own task; the first row of each text on each page is then compared across pages.
    """

    spark: SparkSession
    folder: str
    key_of: Callable[[Column], Column] = xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        bucket_bytes: int = 1 << 18,
        key_of: Callable[[Column], Column] = xxhash64,
    ) -> HashIndex:
        """Index all rows in a new folder. The texts are scanned twice and shuffled once."""
        index = cls(docs.sparkSession, folder, key_of)
        entries = index._entries(docs)
        materialize_to_parquet(
            _build_directory(entries, bucket_bytes), f"{folder}/directory"
        )
        routed = index._route(entries).withColumn("page", _assign_page("identity"))

        key_window = Window.partitionBy("key", "bucket", "page").orderBy("content")
        content_window = Window.partitionBy("key", "bucket", "page", "content").orderBy(
            "preference"
        )
        chained = routed.repartition("bucket", "page").withColumn(
            "link", dense_rank().over(key_window)
        )
        ranked = chained.withColumns(
            {
                "is_first": row_number().over(content_window) == 1,
                "best": first("preference").over(content_window),
                "copies": count("*").over(
                    content_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        pages = ranked.select(
            *(
                "bucket",
                "page",
                "key",
                "link",
                "identity",
                "is_first",
                "best",
                "copies",
            ),
            (col("pages") > 1).alias("overflows"),
            sha2("content", 256).alias("text_sha256"),
            when(col("is_first"), col("content")).alias("content"),
        )
        materialize_to_parquet(pages, f"{folder}/pages")
        return index

    def directory(self) -> DataFrame:
        """Read the directory: one row per ``slot`` with ``bucket``, ``local_depth``, ``pages`` and global ``depth``."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for each indexed row.

        The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity``.

        Each duplicate group keeps the row with the most code points, including whitespace. Ties go to the lowest id,
        with null ids last. Null, empty and whitespace-only texts are considered equal. Identical rows are counted
        individually, and at most one of them is kept. Other input columns are ignored.
        """
        pages = self._pages()
        join_keys = ["bucket", "page", "key", "link"]
        first_rows = pages.where("overflows and is_first")
        merged = first_rows.groupBy("key", "content").agg(
            F.min(struct("best", "page")).alias("winner"),
            F.sum("copies").alias("copies"),
        )
        cross_page_groups = (
            first_rows.select(*join_keys, "content")
            .join(merged, ["key", "content"])
            .drop("content")
        )
        overflow_rows = (
            pages.where("overflows")
            .drop("copies", "content")
            .join(cross_page_groups, join_keys)
        )
        resolved = overflow_rows.withColumns(
            {
                "best": col("winner.best"),
                "is_first": col("is_first") & (col("page") == col("winner.page")),
            }
        )
        return (
            pages.where("not overflows")
            .drop("content")
            .unionByName(resolved.drop("winner"))
            .select(
                "identity.doc_id",
                col("best.doc_id").alias("keep_id"),
                col("copies").alias("group_size"),
                col("is_first").alias("kept"),
                "text_sha256",
                "identity",
            )
        )

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose text is not in the index, preserving all columns."""
        probes = docs.select(
            text_without_whitespace().alias("content"), struct("*").alias("row")
        )
        routed_probes = self._route(
            probes.withColumn("key", self.key_of(col("content")))
        )
        # A probe can land on any page of its bucket, so replicate the bucket's distinct texts to every page.
        indexed_texts = self._route(
            self._pages().where("is_first").select("key", "content").distinct()
        )
        replicated_texts = indexed_texts.withColumn(
            "page", explode(sequence(lit(0), col("pages") - 1))
        )
        salted_probes = routed_probes.withColumn("page", _assign_page("row.doc_id"))
        return salted_probes.join(
            replicated_texts, ["page", "key", "content"], "anti"
        ).select("row.*")

    def _pages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/pages")

    def _entries(self, docs: DataFrame) -> DataFrame:
        sort_key = struct(
            (-length(text_or_empty())).alias("shortness"),
            col("doc_id").isNull().alias("unnamed"),
            col("doc_id").cast("long").alias("doc_id"),
        )
        entries = docs.select(
            identity().alias("identity"),
            sort_key.alias("preference"),
            text_without_whitespace().alias("content"),
        )
        return entries.withColumn("key", self.key_of(col("content")))

    def _route(self, entries: DataFrame) -> DataFrame:
        """Add each key's ``bucket`` and ``pages`` count. The broadcast directory has at most 2**MAX_DEPTH slots."""
        directory = self.directory()
        slot = _low_bits(col("key"), lit(directory.first().depth))
        slots = broadcast(directory.select("slot", "bucket", "pages"))
        return entries.withColumn("slot", slot).join(slots, "slot", "left").drop("slot")


def _build_directory(entries: DataFrame, bucket_bytes: int) -> DataFrame:
    """Build the directory that sequential inserts would produce, using the total size of each key suffix."""
    entry_size = octet_length("content").cast("long") + ENTRY_OVERHEAD_BYTES
    key_sizes = (
        entries.select("key", entry_size.alias("size"))
        .groupBy("key")
        .agg(
            least(F.max("size"), lit(bucket_bytes // 4)).alias("distinct_bytes"),
            F.sum("size").alias("bytes"),
        )
    )

    def sum_sizes(condition: Column) -> list[Column]:
        return [
            F.sum(when(condition, col(name)).otherwise(0)).alias(name)
            for name in ("distinct_bytes", "bytes")
        ]

    leaf_sizes = key_sizes.groupBy(
        _low_bits(col("key"), lit(MAX_DEPTH)).alias("key")
    ).agg(*sum_sizes(lit(True)))
    suffixes = leaf_sizes.withColumn(
        "local_depth", explode(sequence(lit(1), lit(MAX_DEPTH)))
    )

    # One row per split candidate, with the sizes of its two child buckets.
    child_sizes = [
        struct(*sum_sizes(getbit("key", col("local_depth") - 1) == bit))
        for bit in (0, 1)
    ]
    parents = suffixes.groupBy(
        "local_depth", _low_bits(col("key"), col("local_depth") - 1).alias("parent")
    ).agg(F.sum("distinct_bytes").alias("load"), array(*child_sizes).alias("halves"))
    split_parents = parents.where(
        (col("load") > bucket_bytes) | (col("local_depth") == 1)
    )
    children = split_parents.select(
        "local_depth", "parent", posexplode("halves").alias("bit", "half")
    )
    buckets = materialize(
        children.where(
            (col("half.distinct_bytes") <= bucket_bytes)
            | (col("local_depth") == MAX_DEPTH)
        ).select(
            (col("parent") + col("bit") * _power_of_two(col("local_depth") - 1)).alias(
                "bucket"
            ),
            "local_depth",
            "half.distinct_bytes",
            "half.bytes",
        )
    )

    depth = buckets.agg(F.max("local_depth")).first()[0] or 0
    if not depth:
        return entries.sparkSession.sql(
            "SELECT 0L AS slot, 0L AS bucket, 0 AS local_depth, 1L AS pages, 0 AS depth"
        )
    page_bytes = PAGE_TO_BUCKET_RATIO * greatest(
        col("distinct_bytes"), lit(bucket_bytes)
    )
    return buckets.select(
        explode(
            sequence("bucket", lit(2**depth - 1), _power_of_two(col("local_depth")))
        ).alias("slot"),
        "bucket",
        "local_depth",
        greatest(ceil(col("bytes") / page_bytes), lit(1)).alias("pages"),
        lit(depth).alias("depth"),
    )


def _assign_page(id_column: str) -> Column:
    """Assign a row to an arbitrary page of its bucket. Salting by partition id spreads rows with the same id."""
    return pmod(xxhash64(id_column, spark_partition_id()), col("pages"))


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def _low_bits(key: Column, num_bits: Column) -> Column:
    return key.bitwiseAND(_power_of_two(num_bits) - 1)
