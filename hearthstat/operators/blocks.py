"""Partitions stored as NumPy arrays, for iterative models that repeatedly aggregate gradients over their data."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from hearthstat.operators.sizing import SizedFrame, materialize
from hearthstat.session import EXAMPLES_PER_TASK, distribute_package

Block = dict[str, np.ndarray]

# Above this many partial sums, pre-aggregate on the executors so that the driver collects only a few arrays.
MAX_COLLECTED_SUMS = 64


@dataclass(frozen=True)
class BlockTable:
    """A checkpointed table with one block of bounded size per partition."""

    frame: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        table: SizedFrame,
        build_block: Callable[[pd.DataFrame], Block],
        keys: Sequence[str] = (),
        count: int | None = None,
    ) -> BlockTable:
        """Hash-partition a table of distinct rows into sorted blocks, by ``keys`` or by all columns if omitted."""
        spark = table.frame.sparkSession
        distribute_package(spark)
        count = count or math.ceil(table.rows / EXAMPLES_PER_TASK.of(spark))

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                yield _serialize_block(
                    build_block(pa.Table.from_batches(batch_list).to_pandas())
                )

        columns = table.frame.columns
        partitioned_df = table.frame.repartition(
            count, *(keys or columns)
        ).sortWithinPartitions(*columns)
        return cls(
            materialize(
                partitioned_df.mapInArrow(serialize_partition, "payload binary")
            ),
            count,
        )

    def changed(self, transform: Callable[[Block], Block]) -> BlockTable:
        """Apply ``transform`` to every block and checkpoint the result. Unpersists the current cached blocks."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["payload"].to_pylist():
                    yield _serialize_block(transform(pickle.loads(payload)))

        self.unpacked.unpersist()
        return BlockTable(
            materialize(self.frame.mapInArrow(transform_partition, "payload binary")),
            self.count,
        )

    @cached_property
    def unpacked(self) -> RDD[Block]:
        """The deserialized blocks as a cached RDD.

        Training can take a thousand short passes, and a pass over a cached RDD is far cheaper than a DataFrame query.
        """
        return self.frame.rdd.map(lambda row: pickle.loads(row.payload)).cache()

    def total(self, compute: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``compute`` to every block and sum the resulting arrays in a single Spark job."""
        partial_sums = self.unpacked.map(compute).map(pickle.dumps)
        if self.count > MAX_COLLECTED_SUMS:
            num_groups = math.isqrt(self.count)
            keyed_rdd = partial_sums.mapPartitionsWithIndex(
                lambda index, payloads: ((index % num_groups, x) for x in payloads)
            )
            partial_sums = keyed_rdd.groupByKey(num_groups, int).map(
                lambda group: pickle.dumps(_sum_payloads(group[1]))
            )
        return _sum_payloads(partial_sums.collect())


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"payload": [pickle.dumps(block)]})


def _sum_payloads(payloads: Iterable[bytes]) -> np.ndarray:
    """Sum pickled arrays in a deterministic order, so that the result does not depend on task completion order."""
    return sum(map(pickle.loads, sorted(payloads)))
