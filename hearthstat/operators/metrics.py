"""Exact evaluation metrics, computed for multiple models in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from hearthstat.functions.columns import finite_or_null, first_match, ratio_or_zero
from hearthstat.operators.distribution import unpivot_columns
from hearthstat.operators.joins import fill_missing_groups
from hearthstat.operators.running import running_totals, with_rank
from hearthstat.operators.sizing import SizedFrame, measure, create_small_df

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
# Metrics that agree to this many decimals differ only due to summation order and are treated as tied.
_TIE_DECIMALS = 11
_NEGLIGIBLE_R2 = 1e-9


def regression_leaderboard(
    df: DataFrame, label_col: str, models: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each model, ranked by test RMSE.

    ``df`` must have a ``subset`` column ('train' or 'test') and one prediction column per model, named after
    the model. ``weight`` optionally names a column of frequency weights.
    """
    y = col(label_col)
    row_weight = col(weight) if weight else lit(1)

    def when_subset(subset: str, value: Column) -> Column:
        return when(col("subset") == subset, value)

    def size(subset: str) -> Column:
        return coalesce(F.sum(when_subset(subset, row_weight)), lit(0))

    def mean(subset: str, value: Column) -> Column:
        return try_divide(F.sum(when_subset(subset, row_weight * value)), size(subset))

    def variance(subset: str) -> Column:
        has_variance = F.min(when_subset(subset, y)) < F.max(when_subset(subset, y))
        return when(has_variance, mean(subset, y * y) - F.pow(mean(subset, y), 2))

    def error_metrics(model: str) -> Column:
        error = y - col(model)
        return struct(
            lit(model).alias("model"),
            mean("train", error * error).alias("mse_train"),
            mean("test", error * error).alias("mse_test"),
            mean("test", F.abs(error)).alias("mae_test"),
        )

    def r2(subset: str) -> Column:
        score = 1 - try_divide(f"mse_{subset}", f"variance_{subset}")
        return when(F.abs(score) < _NEGLIGIBLE_R2, 0.0).otherwise(score)

    subsets = ("train", "test")
    totals_df = df.agg(
        array(*map(error_metrics, models)).alias("errors"),
        *(size(subset).alias(f"n_{subset}") for subset in subsets),
        *(variance(subset).alias(f"variance_{subset}") for subset in subsets),
    )
    metrics_df = totals_df.select("*", inline("errors")).select(
        "model",
        *(f"n_{subset}" for subset in subsets),
        *(sqrt(f"mse_{subset}").alias(f"rmse_{subset}") for subset in subsets),
        "mae_test",
        *(r2(subset).alias(f"r2_{subset}") for subset in subsets),
    )
    return with_rank(
        metrics_df,
        "rank_no",
        [F.round("rmse_test", _TIE_DECIMALS).asc_nulls_last(), "model"],
    )


def _count_per_output(
    scores_df: DataFrame, label_col: str, *group_by: str
) -> SizedFrame:
    class_counts = count_if(col(label_col)).alias("positives"), count_if(
        ~col(label_col)
    ).alias("negatives")
    return measure(scores_df.groupBy(*group_by, "output").agg(*class_counts))


def classification_leaderboard(
    df: DataFrame, label_col: str, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute the confusion matrix, derived metrics and exact ROC AUC for each model, ranked by AUC.

    Each model is a score column of ``df``. Only finite scores are evaluated, and a score strictly above the
    model's threshold predicts the positive class. Tied scores count as half in the AUC; scores are not binned.
    """
    scores_df = unpivot_columns(
        df,
        [label_col],
        {model: finite_or_null(model) for model in thresholds},
        "model",
        "output",
    )
    predicted_positive = col("output") > first_match(
        (col("model") == model, threshold) for model, threshold in thresholds.items()
    )
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = col("total_negatives") - col("running_negatives") + negatives / 2
    counts = _count_per_output(scores_df, label_col, "model")
    confusion_df = (
        running_totals(counts, {"negatives": negatives}, [desc("output")], ["model"])
        .groupBy("model")
        .agg(
            F.sum(when(predicted_positive, positives)).alias("tp"),
            F.sum(when(predicted_positive, negatives)).alias("fp"),
            F.sum(when(~predicted_positive, positives)).alias("fn"),
            F.sum(when(~predicted_positive, negatives)).alias("tn"),
            try_divide(
                F.sum(positives * negatives_below),
                F.sum(positives) * 1.0 * F.sum(negatives),
            ).alias("roc_auc"),
        )
    )
    models_df = create_small_df(
        df.sparkSession, [(model,) for model in thresholds], "model string"
    )
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    metrics_df = fill_missing_groups(
        models_df, confusion_df, ["model"], CONFUSION_COLUMNS
    ).select(
        "model",
        *CONFUSION_COLUMNS,
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(tp * 2, tp * 2 + fp + fn).alias("f1"),
        "roc_auc",
    )
    return with_rank(metrics_df, "rank_no", [desc_nulls_last("roc_auc"), "model"])


def roc_curve(df: DataFrame, label_col: str, score_col: Column | str) -> DataFrame:
    """Compute the full ROC curve: the origin, then one point per distinct score in descending order."""
    counts = _count_per_output(
        df.select(label_col, finite_or_null(score_col).alias("output")).dropna(),
        label_col,
    )
    totals = counts.frame.agg(F.sum("positives"), F.sum("negatives")).first()
    sum_exprs = {
        "positives": col("positives"),
        "negatives": col("negatives"),
        "points": lit(1),
    }
    points_df = running_totals(
        counts, sum_exprs, [desc("output")], use_all_cores=True
    ).select(
        col("running_points").alias("point_no"),
        col("output").alias("threshold"),
        col("running_positives").alias("tp"),
        col("running_negatives").alias("fp"),
    )
    origin_df = create_small_df(df.sparkSession, [(0, None, 0, 0)], points_df.schema)
    rates = {
        "tpr": try_divide("tp", lit(totals[0])),
        "fpr": try_divide("fp", lit(totals[1])),
    }
    return origin_df.unionByName(points_df).withColumns(rates)
