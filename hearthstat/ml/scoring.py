"""Batch scoring with trained models."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hearthstat.ml.boosting import BoostedTrees
from hearthstat.ml.features import INDEXES, with_area_bin
from hearthstat.ml.forest import WeightedForest, Forest
from hearthstat.ml.linear import LinearModel
from hearthstat.ml.network import Network
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import materialize, measure
from hearthstat.schema import LOG_AREA

Model = BoostedTrees | WeightedForest | Forest | LinearModel | Network


def with_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one prediction column per model, without a shuffle. Requires the standard labels and the log floor area."""
    current_encoding = None
    for name, model in models.items():
        if model.encoding != current_encoding:
            df = model.encoding.apply(df)
            current_encoding = model.encoding
        df = model.score(df, name)
    return df.drop(*INDEXES)


def with_predictions_by_cell(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add the same predictions as ``with_predictions``, optimised for large inputs. Every row must have an area.

    Rows that no tree split can separate form a cell. Tree models score one row per cell, and the predictions are
    joined back to all rows.
    """
    tree_models = {
        name: model
        for name, model in models.items()
        if isinstance(model, BoostedTrees | WeightedForest)
    }
    if not tree_models:
        return with_predictions(df, models)
    encoding = next(iter(tree_models.values())).encoding
    tree_models = {
        name: model for name, model in tree_models.items() if model.encoding == encoding
    }
    area_thresholds = [
        model.thresholds[model.splits == encoding.size - 1]
        for model in tree_models.values()
    ]
    cell_id = col("_cell").cast("long")
    for index_col, labels, offset in zip(INDEXES, encoding.labels, encoding.starts):
        cell_id = cell_id * (len(labels) + 1) + coalesce(
            col(index_col) - offset, lit(len(labels))
        )
    binned_df = with_area_bin(
        encoding.apply(df), "_cell", np.unique(np.concatenate(area_thresholds)).tolist()
    )
    keyed_df = materialize(binned_df.withColumn("_cell", cell_id))

    cells_df = keyed_df.groupBy("_cell").agg(
        *(F.min(name).alias(name) for name in (*INDEXES, LOG_AREA))
    )
    cells_df = cells_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    for name, model in tree_models.items():
        cells_df = model.score(cells_df, name)
    scored_df = join_lookup(
        keyed_df.drop(*INDEXES),
        measure(cells_df.select("_cell", *tree_models)),
        ["_cell"],
    ).drop("_cell")
    return with_predictions_by_cell(
        scored_df,
        {name: model for name, model in models.items() if name not in tree_models},
    )
