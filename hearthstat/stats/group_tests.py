"""Hypothesis tests for differences in group means, using counts, means and sums of squares aggregated in Spark."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, var_pop, when

from hearthstat.stats import tails

ALPHA = 0.05


class GroupMoments(NamedTuple):
    """A group's size, mean and sum of squared deviations from that mean."""

    n: int = 0
    mean: float = math.nan
    squares: float = 0.0

    @property
    def variance(self) -> float:
        return safe_divide(self.squares, self.n - 1)


def safe_divide(numerator: float, denominator: float) -> float:
    """Return the ratio, or NaN if the denominator is not positive."""
    return numerator / denominator if denominator > 0 else math.nan


def compute_group_moments(
    input_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``GroupMoments`` fields of ``value_col`` for each group."""
    return input_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        (var_pop(value_col) * count("*")).alias("squares"),
    )


def compute_variance_components(moments_df: DataFrame, factor_col: str) -> DataFrame:
    """Compute the ``one_way_anova`` inputs for each factor without collecting its groups to the driver."""
    n, mean = col("n"), col("mean")
    ss_between = greatest(
        F.sum(n * mean * mean) - F.pow(F.sum(n * mean), 2) / F.sum(n), lit(0.0)
    )
    return moments_df.groupBy(factor_col).agg(
        count("*").alias("groups"),
        F.sum(n).alias("rows"),
        when(F.min(mean) < F.max(mean), ss_between).otherwise(0.0).alias("ss_between"),
        F.sum("squares").alias("ss_within"),
    )


class AnovaResult(NamedTuple):
    df_between: int | None = None
    df_within: int | None = None
    ss_between: float = math.nan
    ss_within: float = math.nan
    f_stat: float = math.nan
    p_value: float = math.nan
    eta_sq: float = math.nan
    omega_sq: float = math.nan


def one_way_anova(
    n_groups: int, n_rows: int, ss_between: float, ss_within: float
) -> AnovaResult:
    """Run a one-way ANOVA, including the eta-squared and omega-squared effect sizes."""
    df_between = n_groups - 1
    df_within = n_rows - n_groups
    mse = safe_divide(ss_within, df_within)
    ss_total = ss_between + ss_within
    f_stat = safe_divide(safe_divide(ss_between, df_between), mse)
    return AnovaResult(
        df_between,
        df_within,
        ss_between,
        ss_within,
        f_stat,
        p_value=tails.f_upper_tail(f_stat, df_between, df_within),
        eta_sq=safe_divide(ss_between, ss_total),
        omega_sq=safe_divide(ss_between - df_between * mse, ss_total + mse),
    )


class PairComparison(NamedTuple):
    group_a: str
    group_b: str
    mean_diff: float
    se: float
    q_stat: float
    p_adj: float
    lower_95: float
    upper_95: float
    reject: bool | None


def tukey_kramer(groups: Mapping[str, GroupMoments]) -> Iterator[PairComparison]:
    """Run all pairwise comparisons for a small set of groups, controlling the family-wise error rate at ``ALPHA``."""
    df = sum(group.n - 1 for group in groups.values())
    mse = safe_divide(sum(group.squares for group in groups.values()), df)
    q_critical = tails.studentized_range_critical(ALPHA, len(groups), df)
    for (name_a, a), (name_b, b) in combinations(sorted(groups.items()), 2):
        mean_diff = b.mean - a.mean
        se = math.sqrt(mse / 2 * (1 / a.n + 1 / b.n))
        q_stat = safe_divide(abs(mean_diff), se)
        p_adj = tails.studentized_range_upper_tail(q_stat, len(groups), df)
        interval = mean_diff - q_critical * se, mean_diff + q_critical * se
        reject = None if math.isnan(p_adj) else p_adj < ALPHA
        yield PairComparison(
            name_a, name_b, mean_diff, se, q_stat, p_adj, *interval, reject
        )


class WelchResult(NamedTuple):
    t_stat: float
    df: float
    p_value: float
    cohens_d: float


def welch_t_test(a: GroupMoments, b: GroupMoments) -> WelchResult:
    """Test whether two group means differ, without assuming equal variances."""
    mean_diff = a.mean - b.mean
    se_sq_a = safe_divide(a.variance, a.n)
    se_sq_b = safe_divide(b.variance, b.n)
    t_stat = safe_divide(mean_diff, math.sqrt(se_sq_a + se_sq_b))
    df = safe_divide(
        (se_sq_a + se_sq_b) ** 2,
        safe_divide(se_sq_a**2, a.n - 1) + safe_divide(se_sq_b**2, b.n - 1),
    )
    pooled_std = math.sqrt(safe_divide(a.squares + b.squares, a.n + b.n - 2))
    return WelchResult(
        t_stat,
        df,
        tails.student_two_sided(t_stat, df),
        safe_divide(mean_diff, pooled_std),
    )


def correlation_test(n: int, r: float | None) -> tuple[float, float, float]:
    """Return the correlation, t statistic and two-sided p-value. The t statistic is NaN for a perfect correlation."""
    if r is None or n < 3:
        return math.nan, math.nan, math.nan
    if abs(r) == 1:
        return r, math.nan, 0.0
    t_stat = r * math.sqrt((n - 2) / (1 - r * r))
    return r, t_stat, tails.student_two_sided(t_stat, n - 2)
