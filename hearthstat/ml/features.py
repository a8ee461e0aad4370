"""Feature encoding and training set preparation for the predictive models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    pandas_udf,
    sequence,
    struct,
    transform,
    when,
)

from hearthstat.functions.columns import array_literal, holds, position_in
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import (
    SizedFrame,
    collect_bounded,
    materialize,
    measure,
    create_small_df,
)
from hearthstat.schema import DWELLING_FACTORS, LOG_AREA
from hearthstat.session import EXAMPLES_PER_TASK, SizeThreshold, distribute_package

# The categorical columns, the variable names used in reports, and the columns that hold the one-hot indexes.
FACTORS = DWELLING_FACTORS
VARIABLES = ("property_type", "age", "tenure", "fuel", LOG_AREA)
INDEXES = ("type_index", "age_index", "tenure_index", "fuel_index")

# Factors with more labels than this are encoded with a broadcast join instead of a list lookup.
_MAX_SEARCH_LABELS = 200
# The duplicates of a row are expanded in chunks of this size so they can be distributed across tasks.
_COPIES_PER_RUN = 1_000


class NoTrainingRowsError(ValueError):
    """Raised when there are no valid rows to train a model on."""


@dataclass(frozen=True)
class Encoding:
    """One-hot encoding of each factor, with labels in code-point order, followed by the standardised log area."""

    labels: list[list[str]]
    area_mean: float | None
    area_scale: float

    @classmethod
    def from_sums(
        cls, labels: list[list[str]], n: float, total: float, sum_squares: float
    ) -> Encoding:
        if not n:
            return cls(labels, None, 1.0)
        variance = sum_squares / n - (total / n) ** 2
        return cls(
            labels, float(total / n), math.sqrt(variance) if variance > 1e-10 else 1.0
        )

    @classmethod
    def learn(cls, df: DataFrame, weight_col: str | None = None) -> Encoding:
        """Fit the labels and the log area's mean and scale in one scan. ``weight_col`` holds frequency weights."""
        weight = col(weight_col) if weight_col else lit(1)
        area = col(LOG_AREA)
        sums = {"n": weight, "total": weight * area, "squares": weight * area * area}
        combinations_df = df.groupBy(*FACTORS).agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )
        by_label = combinations_df.groupingSets(
            [[factor] for factor in FACTORS], *FACTORS
        )
        label_stats = collect_bounded(
            by_label.agg(*(F.sum(name).alias(name) for name in sums))
        )
        labels = [
            sorted(row[factor] for row in label_stats if row[factor] is not None)
            for factor in FACTORS
        ]
        first_factor_stats = [row for row in label_stats if row[FACTORS[0]] is not None]
        return cls.from_sums(
            labels,
            *(math.fsum(row[name] for row in first_factor_stats) for name in sums),
        )

    @cached_property
    def starts(self) -> list[int]:
        """The offset of each variable in the feature vector. The last entry is the index of the log area."""
        return [0, *accumulate(map(len, self.labels))]

    @property
    def size(self) -> int:
        return self.starts[-1] + 1

    @property
    def features(self) -> list[tuple[str, str]]:
        """The (variable, label) pair of each feature. The log area has an empty label."""
        return [
            (name, label)
            for name, labels in zip(VARIABLES, [*self.labels, [""]])
            for label in labels
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``INDEXES`` columns. Unseen labels get a null index, so they set no indicator."""
        for factor, index_col, labels, offset in zip(
            FACTORS, INDEXES, self.labels, self.starts
        ):
            if len(labels) <= _MAX_SEARCH_LABELS:
                df = df.withColumn(
                    index_col, position_in(factor, labels) + (offset - 1)
                )
            else:
                lookup_df = create_small_df(
                    df.sparkSession,
                    enumerate(labels, offset),
                    f"{index_col} int, {factor} string",
                )
                df = df.drop(index_col).join(broadcast(lookup_df), factor, "left")
        return df

    def unscaled(self) -> Encoding:
        """Return a copy that does not standardise the log area, as used by tree models."""
        return replace(self, area_mean=0.0, area_scale=1.0)

    def scaled_area(self) -> Column:
        return (col(LOG_AREA) - lit(self.area_mean)) / self.area_scale

    def vector(self, *extra_cols: str) -> Column:
        """Assemble the indicators, unscaled log area and any extra columns into a vector for Spark ML trees."""
        positions = sequence(lit(0), lit(self.size - 2))
        indicators = transform(
            positions, lambda pos: holds(pos.isin(*map(col, INDEXES))).cast("double")
        )
        return array_to_vector(
            concat(indicators, array(coalesce(LOG_AREA, lit(math.nan)), *extra_cols))
        )

    def matrix(self, indexes: np.ndarray, log_area: np.ndarray) -> np.ndarray:
        """Build the feature matrix of a batch. An index of -1 writes to the area column, which is then overwritten."""
        vectors = np.zeros((len(log_area), self.size))
        vectors[np.arange(len(log_area)), indexes] = 1
        vectors[:, -1] = (log_area - self.area_mean) / self.area_scale
        return vectors


def to_feature_arrays(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes (one row per factor, -1 for null) and log areas of an encoded batch."""
    indexes = np.stack([batch[name].fillna(-1).to_numpy(np.int32) for name in INDEXES])
    return indexes, batch[LOG_AREA].to_numpy(float)


def with_batch_prediction(encoded_df: DataFrame, output_col: str, predict) -> DataFrame:
    """Add a column computed by calling ``predict(indexes, log_area)`` on each batch in a pandas UDF."""
    distribute_package(encoded_df.sparkSession)

    @pandas_udf("double")
    def predict_udf(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(predict(*to_feature_arrays(batch)))

    return encoded_df.withColumn(output_col, predict_udf(struct(*INDEXES, LOG_AREA)))


def with_area_bin(
    df: DataFrame, output_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Add the 1-based bin number of the log area, found by binary search over the ascending ``thresholds``."""
    threshold_array = array_literal(thresholds, "double")
    n_below = col("_below")
    df = df.withColumn("_below", lit(0))
    for power in reversed(range(len(thresholds).bit_length())):
        probe = n_below + 2**power
        df = df.withColumn(
            "_below",
            when(get(threshold_array, probe - 1) < col(LOG_AREA), probe).otherwise(
                n_below
            ),
        )
    return df.withColumn(output_col, n_below + 1.0).drop("_below")


class TrainingSet(NamedTuple):
    """Training rows and their encoding. Each row has the ``INDEXES``, the log area, a ``target`` and a count ``n``."""

    rows: SizedFrame
    encoding: Encoding

    @classmethod
    def of(cls, df: DataFrame, target_col: str) -> TrainingSet:
        examples_df = df.select(
            *FACTORS, LOG_AREA, col(target_col).cast("double").alias("target")
        )
        return cls.of_counted(
            measure(
                examples_df.groupBy(*examples_df.columns).agg(F.count("*").alias("n"))
            )
        )

    @classmethod
    def of_counted(cls, counts: SizedFrame) -> TrainingSet:
        if not counts.rows:
            raise NoTrainingRowsError(
                "No row has all the features and a usable target."
            )
        encoding = Encoding.learn(counts.frame, "n")
        return cls(
            SizedFrame(encoding.apply(counts.frame).drop(*FACTORS), counts.rows),
            encoding,
        )

    def exceeds(self, limit: SizeThreshold) -> bool:
        """Return whether the row count, including duplicates, exceeds ``limit``."""
        return self.rows.frame.agg(F.sum("n")).first()[0] > limit.of(
            self.rows.frame.sparkSession
        )

    def laid_out(self) -> SizedFrame:
        """Expand each row into ``n`` rows, in balanced partitions whose content and order depend only on the data.

        Spark ML seeds its sampling per partition, so this makes a model reproducible for any input partitioning.
        """
        counts_df = self.rows.frame
        n = col("n")
        cols = [*INDEXES, LOG_AREA, "target"]
        total = counts_df.agg(F.sum(n)).first()[0]
        chunks_df = counts_df.withColumn(
            "first", explode(sequence(lit(0), n - 1, lit(_COPIES_PER_RUN)))
        )
        partitioned_df = chunks_df.repartition(
            math.ceil(total / EXAMPLES_PER_TASK.of(counts_df.sparkSession)),
            *cols,
            "first",
        )
        copy_ids = sequence("first", least(col("first") + _COPIES_PER_RUN, n) - 1)
        expanded_df = (
            partitioned_df.withColumn("copy", explode(copy_ids))
            .select(*cols)
            .sortWithinPartitions(*cols)
        )
        return SizedFrame(materialize(expanded_df), total)

    def area_thresholds(self, max_bins: int) -> list[float]:
        """Return log area thresholds for at most ``max_bins`` quantile bins, each midway between adjacent values."""
        area_counts = measure(
            self.rows.frame.groupBy(LOG_AREA).agg(F.sum("n").alias("n"))
        )
        total = area_counts.frame.agg(F.sum("n")).first()[0]
        cumulative_df = running_totals(area_counts, {"n": col("n")}, [LOG_AREA])
        quantile = floor((col("running_n") - col("n") / 2) * max_bins / total)
        by_bin = cumulative_df.groupBy(
            (quantile if area_counts.rows > max_bins else col(LOG_AREA)).alias("part")
        )
        ranges = sorted(
            by_bin.agg(
                F.min(LOG_AREA).alias("low"), F.max(LOG_AREA).alias("high")
            ).collect()
        )
        return [(lower.high + upper.low) / 2 for lower, upper in pairwise(ranges)]

    def merged(self, thresholds: Sequence[float], by_target: bool) -> SizedFrame:
        """Aggregate rows that no split can separate into one row with their count as ``weight`` and mean ``target``.

        The log area is replaced by its 1-based bin number under ``thresholds``. With ``by_target``, the target is also
        a grouping key. The output size is bounded by the labels and thresholds, regardless of the input row count.
        """
        binned_df = with_area_bin(self.rows.frame, LOG_AREA, thresholds)
        grouped = binned_df.groupBy(
            *INDEXES, LOG_AREA, when(lit(by_target), col("target")).alias("only_target")
        )
        # Decimal sums are exact, so the means do not depend on row order.
        total = F.sum(
            col("n").cast("decimal(15, 0)") * col("target").cast("decimal(22, 12)")
        ).cast("double")
        weight = F.sum("n").cast("double")
        cols = [*INDEXES, LOG_AREA, "target"]
        df, count = measure(
            grouped.agg((total / weight).alias("target"), weight.alias("weight")).drop(
                "only_target"
            )
        )
        n_partitions = math.ceil(count / EXAMPLES_PER_TASK.of(df.sparkSession))
        return SizedFrame(
            materialize(
                df.repartition(n_partitions, *cols).sortWithinPartitions(*cols)
            ),
            count,
        )
