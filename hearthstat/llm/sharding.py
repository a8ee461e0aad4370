"""A uniform shuffle of a corpus into shards, by the two-pass external method. Uses built-in functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthstat.llm.expressions import powers_of_two, let
from hearthstat.llm.records import identity, materialize_to_parquet, text_or_empty
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import SizedFrame, materialize, measure

RECORD_OVERHEAD_BYTES = 8
MIN_BUCKETS = 256
BUCKET_ROWS = 65_536
# Chance alone never puts so many rows more than twice the mean into a bucket.
SURPLUS_ROWS = 100


def record_size() -> Column:
    """The UTF-8 bytes of the text, none for null, plus those of the id."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, gapless from 0. Shards differ by one row at most.

    The first pass scatters the rows by a seeded hash into buckets of about ``bucket_bytes``. The second gives each
    bucket a Fisher-Yates shuffle. The buckets laid end to end are then a uniform permutation, which is cut into
    shards. Rows are shuffled once, and the result depends on the rows and the seed but not on the partitioning.

    Copies of a text scatter by their ids. Rows equal in both id and text share a bucket, and each gets its own slot.
    If they overfill it, its rows are scattered anew by their place in the input; only then does partitioning matter.
    Null ids and texts are values like any other. All columns are kept, but ``shard`` and ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = docs.drop("shard", "slot")
    scatter = xxhash64(identity(), lit(seed)).alias("scatter")
    seen = Observation()
    sized = docs.select(scatter, record_size().alias("size"))
    hashes = materialize(
        sized.observe(
            seen, F.count("*").alias("rows"), F.sum("size").alias("bytes")
        ).drop("size")
    )
    rows = seen.get["rows"]
    size = seen.get["bytes"] or 0
    buckets = max(
        MIN_BUCKETS, math.ceil(size / bucket_bytes), math.ceil(rows / BUCKET_ROWS)
    )
    bucket = pmod("scatter", lit(buckets))

    scattered = docs.select(scatter, struct("*").alias("row")).withColumn(
        "bucket", bucket
    )
    counts = measure(
        hashes.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    )
    overfull = measure(
        counts.frame.where(col("rows") > 2 * rows / buckets + SURPLUS_ROWS).select(
            "bucket"
        )
    )
    if overfull.rows:
        scattered, counts = _redistribute_overfull_buckets(
            scattered, counts, overfull, bucket
        )
    orders = running_totals(
        counts, {"rows": col("rows")}, ["bucket"], use_all_cores=True
    ).select(
        "bucket",
        (col("running_rows") - col("rows")).alias("rows_before"),
        fisher_yates(col("rows"), xxhash64("bucket", lit(seed))).alias("places"),
    )

    arrival = row_number().over(Window.partitionBy("bucket").orderBy("scatter"))
    arrived = scattered.withColumn("arrival", arrival).join(
        orders.hint("shuffle_hash"), "bucket"
    )
    placed = arrived.select(
        "row",
        (col("rows_before") + element_at("places", col("arrival"))).alias("position"),
    )
    shard = expr(f"position * {shards} div {max(rows, 1)}")
    first_of_shard = expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*",
        col("shard").cast("int"),
        (col("position") - first_of_shard).alias("slot"),
    )


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 0) -> DataFrame:
    """Write the shuffled rows to a new folder as ``shard=<n>`` Parquet, each file in slot order, and read them back."""
    shuffled = shuffle_into_shards(docs, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(folder)


def fisher_yates(size: Column, seed: Column) -> Column:
    """An array with the final place of each of ``size`` items, after step i has swapped places i and draw(i) <= i.

    SQL arrays cannot be changed in place, so the swaps are traced in O(n log n) instead. Step i puts item i at its
    draw. The item rests there until a later step t draws the same place and so moves it to place t, where it rests
    until a still later step draws t, and so on. Pointer doubling follows these chains to their ends.
    """
    steps = sequence(lit(0).cast("long"), size - 1)

    def visit(place: Column, step: Column, is_start: bool) -> Column:
        return struct(
            place.alias("place"), step.alias("step"), lit(is_start).alias("is_start")
        )

    def next_steps(visits: Column) -> Column:
        """Each visit with the next step that draws its place: first the draws, then the starts, in step order."""

        def with_next(this: Column, index: Column) -> Column:
            following = get(visits, index + 1)
            next_step = when(following.place == this.place, following.step)
            return struct(
                this.is_start,
                this.step,
                this.place.alias("place"),
                next_step.alias("next_step"),
            )

        return sort_array(transform(visits, with_next))

    def final_places(traced: Column) -> Column:
        count = size.cast("int")
        onward = transform(
            F.slice(traced, count + 1, count),
            lambda start: coalesce(start.next_step, start.place),
        )
        ends = aggregate(
            powers_of_two(size),
            onward,
            lambda to, _: transform(to, lambda p: get(to, p.cast("int"))),
        )
        return let(
            ends,
            lambda end: transform(
                F.slice(traced, 1, count),
                lambda draw: coalesce(get(end, draw.next_step.cast("int")), draw.place),
            ),
        )

    draws = transform(
        steps, lambda step: visit(pmod(xxhash64(seed, step), step + 1), step, False)
    )
    starts = transform(steps, lambda step: visit(step, step, True))
    return let(let(sort_array(concat(draws, starts)), next_steps), final_places)


def _redistribute_overfull_buckets(
    rows: DataFrame, counts: SizedFrame, overfull: SizedFrame, bucket: Column
) -> tuple[DataFrame, SizedFrame]:
    """Empty the overfull buckets into all buckets. The moved rows are stored, so that no retry can move them again."""
    new_hash = xxhash64("scatter", monotonically_increasing_id())
    leaving = join_lookup(rows, overfull, ["bucket"], "semi").withColumn(
        "scatter", new_hash
    )
    moved = materialize_to_parquet(leaving.withColumn("bucket", bucket)).frame
    staying, their_counts = (
        join_lookup(table, overfull, ["bucket"], "anti")
        for table in (rows, counts.frame)
    )
    all_counts = their_counts.unionByName(moved.select("bucket", lit(1).alias("rows")))
    return staying.unionByName(moved), measure(
        all_counts.groupBy("bucket").agg(F.sum("rows").alias("rows"))
    )
