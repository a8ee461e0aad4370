"""Feature importances and exact Shapley values for gradient-boosted tree models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pandas_udf,
    posexplode,
    struct,
    try_divide,
    when,
)

from hearthstat.ml.boosting import NO_SPLIT, BoostedTrees
from hearthstat.ml.features import (
    INDEXES,
    VARIABLES,
    Encoding,
    TrainingSet,
    to_feature_arrays,
)
from hearthstat.operators.running import with_rank
from hearthstat.operators.sizing import materialize, create_small_df, spread
from hearthstat.schema import LOG_AREA
from hearthstat.session import distribute_package

# A row's split decisions for one tree must fit in a 64-bit bitmask.
_MAX_DEPTH = 6


def importance_table(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Return one row per feature, ranked by descending importance, with the total importance of its variable."""
    features = [
        (*feature, importance)
        for feature, importance in zip(model.encoding.features, model.importances())
    ]
    variable_totals = Counter()
    for variable, _, importance in features:
        variable_totals[variable] += importance
    ranked = sorted(features, key=lambda feature: (-feature[2], feature[:2]))
    return create_small_df(
        spark,
        [
            (*feature, variable_totals[feature[0]], rank)
            for rank, feature in enumerate(ranked, 1)
        ],
        "variable string, feature_level string, importance double, variable_importance double, rank_no int",
    )


def top_variables_by_importance(
    importances_df: DataFrame, count: int = 10
) -> DataFrame:
    variables_df = importances_df.select(
        "variable", col("variable_importance").alias("importance")
    ).distinct()
    return variables_df.orderBy(desc("importance"), "variable").limit(count)


def base_value(model: BoostedTrees) -> float:
    """Return the mean prediction over the training rows."""
    return model.start + float(
        np.average(model.leaves, axis=1, weights=model.cover).sum()
    )


def compute_shapley_values(
    model: BoostedTrees, indexes: np.ndarray, log_area: np.ndarray
) -> np.ndarray:
    """Compute path-dependent Shapley values (Lundberg et al., 2020) with shape (rows, features).

    Rows with the same split decisions in a tree have the same values for that tree, so the values are
    computed only once for each of the few distinct decision patterns.
    """
    if model.depth > _MAX_DEPTH:
        raise ValueError(
            f"Shapley values are available for trees up to depth {_MAX_DEPTH}."
        )
    values = np.zeros((model.encoding.size, len(log_area)))
    for splits, thresholds, leaves, cover in zip(
        model.splits, model.thresholds, model.leaves, model.cover
    ):
        decisions = np.zeros(len(log_area), np.int64)
        for node in np.flatnonzero(splits != NO_SPLIT):
            decisions += model.goes_right(
                indexes, log_area, splits[node], thresholds[node]
            ) * (1 << node)
        pattern_ids, patterns = pd.factorize(decisions)
        features, node_feature = np.unique(splits, return_inverse=True)
        for feature, pattern_values in zip(
            features, _tree_shapley_values(node_feature, leaves, cover, patterns).T
        ):
            if feature != NO_SPLIT:
                values[feature] += pattern_values[pattern_ids]
    return values.T


def _tree_shapley_values(
    node_feature: np.ndarray,
    leaves: np.ndarray,
    cover: np.ndarray,
    patterns: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley values of a single tree for each decision pattern and feature.

    A leaf's weight is a product with one factor per feature: an indicator that the row follows the path
    if the feature is in the coalition, otherwise the fraction of training rows that follow it. The average
    over feature permutations equals an integral over the inclusion probability (Owen, 1972), which
    Gauss-Legendre quadrature evaluates exactly.
    """
    depth = len(node_feature).bit_length()
    covered_leaves = np.flatnonzero(cover > 0)
    leaf_idx = np.arange(len(covered_leaves))
    cover_ratio = np.ones((len(covered_leaves), node_feature.max() + 1))
    on_path = np.ones((len(patterns), *cover_ratio.shape))
    for level in range(depth):
        child = covered_leaves >> (depth - level - 1)
        node = 2**level - 1 + child // 2
        child_cover = cover.reshape(2 ** (level + 1), -1).sum(axis=1)
        cover_ratio[leaf_idx, node_feature[node]] *= child_cover[child] / (
            child_cover[child] + child_cover[child ^ 1]
        )
        on_path[:, leaf_idx, node_feature[node]] *= (
            patterns[:, None] >> node
        ) & 1 == child & 1

    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    integral = np.zeros_like(on_path)
    for inclusion_prob, weight in zip((points + 1) / 2, weights / 2):
        factors = inclusion_prob * on_path + (1 - inclusion_prob) * cover_ratio
        integral += weight * factors.prod(axis=2, keepdims=True) / factors
    return np.einsum(
        "l,plf->pf", leaves[covered_leaves], (on_path - cover_ratio) * integral
    )


def explain_rows(
    model: BoostedTrees, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, the prediction, the base value and one ``phi_`` column per variable for each row."""
    distribute_package(df.sparkSession)
    output_cols = [
        "prediction",
        "base_value",
        *(f"phi_{variable}" for variable in VARIABLES),
    ]
    base = base_value(model)

    @pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def explain_udf(batch: pd.DataFrame) -> pd.DataFrame:
        arrays = to_feature_arrays(batch)
        variable_phi = np.add.reduceat(
            compute_shapley_values(model, *arrays), model.encoding.starts, axis=1
        )
        return pd.DataFrame(
            dict(zip(output_cols, [model.predict(*arrays), base, *variable_phi.T]))
        )

    explanation = explain_udf(struct(*INDEXES, LOG_AREA)).alias("_values")
    return (
        model.encoding.apply(df)
        .select(*keep_cols, explanation)
        .select(*keep_cols, "_values.*")
    )


class ShapleyExplanation:
    """Shapley values of a model's training rows, computed on executors once per distinct feature vector."""

    def __init__(self, model: BoostedTrees, training: TrainingSet):
        self._encoding = model.encoding
        self._spark = training.rows.frame.sparkSession
        distribute_package(self._spark)

        def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(
                    phi=list(compute_shapley_values(model, *to_feature_arrays(batch)))
                )

        distinct_df = materialize(
            training.rows.frame.groupBy(*INDEXES, LOG_AREA).agg(F.sum("n").alias("n"))
        )
        schema = f"{distinct_df.schema.toNullable().toDDL()}, phi array<double>"
        self._values = materialize(
            spread(distinct_df).mapInPandas(explain_batches, schema)
        )

    def summary(self) -> DataFrame:
        """Rank features by mean absolute Shapley value, and include the mean over rows where each is active."""
        n, phi = col("n"), col("value")
        n_active = F.sum(when(_is_active_feature(self._encoding), n).otherwise(0))
        means_df = (
            self._long()
            .groupBy("feature")
            .agg(
                n_active.alias("n_active"),
                (F.sum(n * F.abs(phi)) / F.sum(n)).alias("mean_abs_phi"),
                try_divide(
                    F.sum(when(_is_active_feature(self._encoding), n * phi)), n_active
                ).alias("mean_phi_active"),
            )
        )
        summary_df = self._feature_names().join(means_df, "feature").drop("feature")
        return with_rank(
            summary_df, "rank_no", [desc("mean_abs_phi"), "variable", "feature_level"]
        )

    def dependence(self, features: Sequence[tuple[str, str]]) -> DataFrame:
        """Return the dependence plot points for the given features, with a row count per point."""
        is_area = col("feature") == self._encoding.size - 1
        value = when(is_area, col(LOG_AREA)).otherwise(
            _is_active_feature(self._encoding).cast("double")
        )
        is_selected = col("feature").isin(
            [self._encoding.features.index(feature) for feature in features]
        )
        return (
            self._long()
            .where(is_selected)
            .join(self._feature_names(), "feature")
            .groupBy(
                "variable",
                "feature_level",
                value.alias("feature_value"),
                col("value").alias("phi"),
            )
            .agg(F.sum("n").alias("n_rows"))
        )

    def _long(self) -> DataFrame:
        return self._values.select(
            *INDEXES, LOG_AREA, "n", posexplode("phi").alias("feature", "value")
        )

    def _feature_names(self) -> DataFrame:
        names = [
            (index, *feature) for index, feature in enumerate(self._encoding.features)
        ]
        return create_small_df(
            self._spark, names, "feature int, variable string, feature_level string"
        )


def _is_active_feature(encoding: Encoding) -> Column:
    return col("feature").isin(*map(col, INDEXES), lit(encoding.size - 1))
