"""Per-group cross products of regression terms, computed in a single aggregation.

These sums are sufficient statistics for least squares, fixed effects, clustered standard errors, the wild
cluster bootstrap and mixed models. Their size depends on the number of groups and factor levels rather than
the row count, so every model is fitted on the full dataset with one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, combinations_with_replacement, compress
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthstat.functions.columns import position_in, sum_of
from hearthstat.operators.sizing import TooLargeError
from hearthstat.session import distribute_package

MAX_MARGINS = 5_000_000
MAX_MATRIX_ENTRIES = 20_000_000
_ENTRIES_PER_CHUNK = 2_000_000


class Term(NamedTuple):
    """A design matrix column: either a numeric variable or the indicator for one factor level."""

    variable: str
    level: Any = None


INTERCEPT = Term("intercept")


class SparseEntries(NamedTuple):
    """One sparse symmetric matrix per group, in coordinate (COO) format. Duplicate entries are summed."""

    group: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class CrossProducts:
    """The cross-product matrix (X'X) of each group.

    A group is a tuple of values for ``keys``. The intercept is term 0, followed by the levels of each
    factor in ascending order, then the numeric variables.
    """

    keys: Sequence[str]
    groups: list[tuple]
    terms: list[Term]
    entries: SparseEntries

    def _add_up(
        self, row_indices: np.ndarray, n_rows: int, values: np.ndarray
    ) -> np.ndarray:
        n_terms = len(self.terms)
        if n_rows * n_terms > MAX_MATRIX_ENTRIES:
            raise TooLargeError(
                f"A model with {n_terms:,} terms in {len(self.groups):,} groups is too wide."
            )
        return (
            np.bincount(
                row_indices * n_terms + self.entries.column, values, n_rows * n_terms
            )
            .astype(float)
            .reshape(-1, n_terms)
        )

    @cached_property
    def total(self) -> np.ndarray:
        """The cross-product matrix summed over all groups."""
        return self._add_up(self.entries.row, len(self.terms), self.entries.value)

    def total_rows(self, term_indices: Sequence[int]) -> np.ndarray:
        """Return selected rows of ``total`` without materialising the full matrix."""
        output_rows = np.full(len(self.terms), len(term_indices))
        output_rows[term_indices] = np.arange(len(term_indices))
        return self._add_up(
            output_rows[self.entries.row], len(term_indices) + 1, self.entries.value
        )[:-1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply each group's matrix by a shared or per-group weight vector."""
        group, row, _, value = self.entries
        group_weights = np.broadcast_to(weights, (len(self.groups), len(self.terms)))
        return self._add_up(group, len(self.groups), value * group_weights[group, row])

    @cached_property
    def sums(self) -> np.ndarray:
        """The per-group sum of each term. The intercept column holds the group size."""
        return self.times(self.vector({INTERCEPT: 1.0}))

    @cached_property
    def means(self) -> np.ndarray:
        return self.sums / self.sums[:, :1]

    @cached_property
    def index(self) -> dict[Term, int]:
        return {term: i for i, term in enumerate(self.terms)}

    @property
    def n(self) -> int:
        return int(self.sums[:, 0].sum())

    def columns(self, variable: str) -> list[int]:
        return [i for i, term in enumerate(self.terms) if term.variable == variable]

    def levels(self, factor: str) -> list:
        return [self.terms[i].level for i in self.columns(factor)]

    def design(self, *variables: str) -> list[int]:
        """Return the column indices of the intercept and variables, dropping the first level of each factor."""
        columns = [0]
        for variable in variables:
            is_factor = Term(variable) not in self.index
            columns += self.columns(variable)[is_factor:]
        return columns

    def vector(self, values: Mapping[Term, float]) -> np.ndarray:
        return np.array([values.get(term, 0.0) for term in self.terms], dtype=float)

    def pooled(self, by: str, **only: Any) -> CrossProducts:
        """Filter to the groups matching the key values in ``only``, then pool them by the key ``by``.

        Factor levels that do not occur in the selected groups are dropped.
        """
        group_keys = [dict(zip(self.keys, group)) for group in self.groups]
        labels = np.array(
            [
                group[by] if only.items() <= group.items() else None
                for group in group_keys
            ],
            dtype=object,
        )
        new_group_idx, groups = pd.factorize(labels, sort=True)
        entry_mask = new_group_idx[self.entries.group] >= 0
        group, row, column, value = (array[entry_mask] for array in self.entries)
        term_mask = np.isin(np.arange(len(self.terms)), row) | [
            term.level is None for term in self.terms
        ]
        new_term_idx = term_mask.cumsum() - 1
        entries = SparseEntries(
            new_group_idx[group], new_term_idx[row], new_term_idx[column], value
        )
        return CrossProducts(
            [by],
            [(label,) for label in groups],
            list(compress(self.terms, term_mask)),
            entries,
        )


def compute_cross_products(
    df: DataFrame,
    factors: Sequence[str],
    numeric_cols: Sequence[str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> CrossProducts:
    """Compute per-group cross products without one-hot encoding. The input columns must not contain nulls.

    Rows are partially aggregated into one cell per combination of levels before the shuffle, so large groups
    do not cause skew. The cross product of two indicators is then a two-way marginal total of the cells.
    """
    weight_expr = f"double({weight or 1})"
    products = [
        (),
        *((name,) for name in numeric_cols),
        *combinations_with_replacement(numeric_cols, 2),
    ]
    product_exprs = {
        f"_sum{i}": " * ".join([weight_expr, *product])
        for i, product in enumerate(products)
    }
    df = df.withColumns({name: col(name).cast("double") for name in numeric_cols})
    cells_df = df.groupBy(*group_by, *factors).agg(
        *(F.expr(f"sum({expr}) as {name}") for name, expr in product_exprs.items())
    )

    # Two-way margins need only the count, one-way margins also the numeric sums, and group totals all products.
    n_grouped_factors = sum_of(
        col(factor).isNotNull().cast("int") for factor in factors
    )
    n_required_sums = lit([len(products), 1 + len(numeric_cols), 1])[n_grouped_factors]
    grouping_sets = [
        [*group_by, *subset]
        for size in range(3)
        for subset in combinations(factors, size)
    ]
    margins = (
        cells_df.groupingSets(grouping_sets, *group_by, *factors)
        .agg(F.array(*map(F.sum, product_exprs)).alias("sums"))
        .withColumn("sums", F.slice("sums", 1, n_required_sums))
        .limit(MAX_MARGINS + 1)
        .toArrow()
    )
    if len(margins) > MAX_MARGINS:
        raise TooLargeError(
            f"The labels of {', '.join([*group_by, *factors])} make too many combinations."
        )
    return _assemble_cross_products(margins, factors, numeric_cols, group_by, products)


def _assemble_cross_products(
    margins: pa.Table,
    factors: Sequence[str],
    numeric_cols: Sequence[str],
    group_by: Sequence[str],
    products: Sequence[tuple],
) -> CrossProducts:
    labels = margins.drop_columns("sums").to_pandas(integer_object_nulls=True)
    sums = margins["sums"].combine_chunks()
    terms, factor_indices = [INTERCEPT], []
    for factor in factors:
        codes, levels = pd.factorize(labels[factor], sort=True)
        factor_indices.append(np.where(codes < 0, 0, codes + len(terms)))
        terms += [Term(factor, level) for level in levels.tolist()]
    numeric_index = {
        name: len(terms) + offset for offset, name in enumerate(numeric_cols)
    }
    terms += map(Term, numeric_cols)

    keys = (
        list(zip(*(labels[name].tolist() for name in group_by)))
        if group_by
        else [()] * len(margins)
    )
    group_index = {key: i for i, key in enumerate(sorted(set(keys)))}

    # Each margin maps to a pair of terms: two indicators, an indicator and the intercept, or the intercept twice.
    # Each numeric variable in a product replaces one intercept. An indicator's diagonal entry equals its count.
    group_ids = np.array([group_index[key] for key in keys], dtype=int)
    term_pairs = np.sort(
        [np.zeros_like(group_ids), np.zeros_like(group_ids), *factor_indices], axis=0
    )[-2:]
    offsets = sums.offsets.to_numpy()
    values = sums.values.to_numpy()
    is_one_way = (term_pairs[0] == 0) & (term_pairs[1] > 0)
    parts = [
        (
            group_ids[is_one_way],
            term_pairs[1, is_one_way],
            term_pairs[1, is_one_way],
            values[offsets[:-1][is_one_way]],
        )
    ]
    for i, product in enumerate(products):
        margin_idx = np.flatnonzero(np.diff(offsets) > i)
        row, column = (
            *(np.full(len(margin_idx), numeric_index[name]) for name in product),
            *term_pairs[len(product) :, margin_idx],
        )
        value, is_off_diagonal = values[offsets[margin_idx] + i], row != column
        parts.append((group_ids[margin_idx], row, column, value))
        parts.append(
            tuple(
                array[is_off_diagonal]
                for array in (group_ids[margin_idx], column, row, value)
            )
        )
    return CrossProducts(
        group_by,
        list(group_index),
        terms,
        SparseEntries(*map(np.concatenate, zip(*parts))),
    )


def sum_over_rows(
    df: DataFrame,
    products: CrossProducts,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    within_groups: bool = False,
) -> np.ndarray:
    """Rescan the input of ``products``, apply ``batch_fn`` to each batch and sum the flattened results.

    ``batch_fn`` receives the batch's design matrix, with one row per input row. With ``within_groups``, the
    matrix is demeaned by group, which requires a single grouping key.
    """
    distribute_package(df.sparkSession)
    numeric_cols = [term.variable for term in products.terms[1:] if term.level is None]
    factors = list(
        dict.fromkeys(
            term.variable for term in products.terms if term.level is not None
        )
    )

    def encode_labels(column: str, labels: Sequence, start_index: int) -> Column:
        return (
            position_in(col(column).cast("string"), list(map(str, labels)))
            + (start_index - 1)
        ).alias(column)

    columns = [
        encode_labels(factor, products.levels(factor), products.columns(factor)[0])
        for factor in factors
    ]
    columns += [col(name).cast("double") for name in numeric_cols]
    n_terms, group_means = len(products.terms), None
    if within_groups:
        columns.append(
            encode_labels(*products.keys, [label for (label,) in products.groups], 0)
        )
        group_means = products.means

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        chunk_size = max(_ENTRIES_PER_CHUNK // n_terms, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            x = np.zeros((chunk.num_rows, n_terms))
            row_indices = np.arange(chunk.num_rows)
            for column in (0, *(chunk[factor].to_numpy() for factor in factors)):
                x[row_indices, column] = 1.0
            for column, name in enumerate(numeric_cols, n_terms - len(numeric_cols)):
                x[:, column] = chunk[name].to_numpy()
            if group_means is not None:
                x -= group_means[chunk[-1].to_numpy()]
            total = batch_fn(x).ravel() + (total if total.size else 0.0)
        yield pa.record_batch({"place": np.arange(total.size), "value": total})

    sums_df = (
        df.select(*columns)
        .mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value"))
    )
    return sums_df.toArrow().sort_by("place")[1].to_numpy()
