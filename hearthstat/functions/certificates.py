"""Row-level certificate expressions and the aggregates shared by most reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, get, lit, log, lower, when

from hearthstat import rules
from hearthstat.functions.columns import (
    parse_iso_date,
    array_literal,
    first_match,
    holds,
    is_finite,
    keyword_label,
    year_range_label,
    strip,
    within_bounds,
)
from hearthstat.schema import (
    AGE_BAND,
    AREA,
    BAND_SCORE,
    BELOW_C,
    CO2,
    LODGEMENT_DATE,
    EFFICIENCY_GAP,
    HAS_GAS,
    LOG_AREA,
    PERIOD,
    PERIOD_ORDER,
    POTENTIAL_SCORE,
    RATING,
    SCORE,
    YEAR,
)

BAND_SCORES = {
    rating: len(rules.RATINGS) - index for index, rating in enumerate(rules.RATINGS)
}


def _lookup_by_policy_period(values: Sequence, element_type: str) -> Column:
    """Look up the value for the lodgement year's policy period, or null if there is none.

    Spark inlines expressions into downstream filters. A chain of comparisons would then parse the date
    once per comparison, whereas a lookup by year parses it only once.
    """
    value_by_year = {
        year: value
        for period, value in zip(rules.POLICY_PERIODS, values)
        for year in range(period.first, period.last + 1)
    }
    years = range(min(value_by_year), max(value_by_year) + 1)
    return get(
        array_literal(map(value_by_year.get, years), element_type),
        col(YEAR) - years.start,
    )


_DERIVED_COLUMNS = {
    LODGEMENT_DATE: lambda: parse_iso_date(LODGEMENT_DATE),
    YEAR: lambda: F.year(parse_iso_date(LODGEMENT_DATE)),
    PERIOD: lambda: _lookup_by_policy_period(rules.PERIOD_LABELS, "string"),
    PERIOD_ORDER: lambda: _lookup_by_policy_period(list(rules.PERIOD_BY_ORDER), "int"),
    EFFICIENCY_GAP: lambda: col(POTENTIAL_SCORE) - col(SCORE),
    BAND_SCORE: lambda: first_match(
        (col(RATING) == band, score) for band, score in BAND_SCORES.items()
    ),
    BELOW_C: lambda: holds(col(SCORE) < rules.BAND_C_MIN_SCORE),
    LOG_AREA: lambda: log(AREA),
    HAS_GAS: lambda: holds(col("mains_gas_flag") == "Y"),
}


def add_derived_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named derived columns in order. The lodgement year must be added before the policy period."""
    for name in names:
        df = df.withColumn(name, _DERIVED_COLUMNS[name]())
    return df


def is_plausible(*names: str) -> Column:
    """Check that all the named measurements are within their plausible bounds."""
    return within_bounds({name: rules.PLAUSIBLE_BOUNDS[name] for name in names})


def has_valid_efficiency_gap() -> Column:
    """Check that both efficiency scores are finite and the potential score is at least the current score."""
    return (
        is_finite(SCORE)
        & is_finite(POTENTIAL_SCORE)
        & (col(POTENTIAL_SCORE) >= col(SCORE))
    )


def in_core_years() -> Column:
    return holds(col(YEAR) <= rules.LAST_CORE_YEAR)


def is_new_build() -> Column:
    return holds(lower(strip("transaction_type")) == "new dwelling")


def violations() -> dict[str, Column]:
    """Return a rule violation flag for each validated column. A null year passes; a null measurement fails."""
    is_invalid_year = holds(~col(YEAR).between(*rules.STUDY_YEARS))
    return {YEAR: is_invalid_year} | {
        name: ~holds(is_plausible(name)) for name in (SCORE, CO2, AREA)
    }


def report_age_group() -> Column:
    """Map the standard age band to the report's age group, or null if none matches.

    Any band containing 1900 maps to 'Pre-1900', so the '1900-1929' group is always empty.
    ``profile_age_group`` distinguishes the two.
    """
    band = col(AGE_BAND)
    oldest, _, *middle_groups, newest = rules.REPORT_AGE_GROUPS
    keywords = (
        {oldest: ["1900"]}
        | {group: [group] for group in middle_groups}
        | {newest: ["2012"]}
    )
    return when(band.ilike("%pre%"), oldest).otherwise(keyword_label(band, keywords))


def profile_age_group() -> Column:
    """Map an official age band or a plain year to the housing profile's age group, or null if none matches."""
    band = col(AGE_BAND)
    keywords = {
        year_range.label: bands
        for year_range, bands in rules.PROFILE_AGE_GROUPS.items()
    }
    return first_match(
        [
            (
                band.contains(rules.OFFICIAL_AGE_BAND_MARKER),
                keyword_label(band, keywords),
            ),
            (
                band.rlike(r"\A\d+\z"),
                year_range_label(band.try_cast("double"), rules.PROFILE_AGE_GROUPS),
            ),
        ]
    )


def fuel_group() -> Column:
    """Map the free-text main fuel to the first fuel group with a matching keyword."""
    return coalesce(
        keyword_label(lower("main_fuel"), rules.FUEL_KEYWORDS),
        lit(rules.UNMATCHED_FUEL_LABEL),
    )


def n_cert() -> Column:
    return count("*").alias("n_cert")


def mean_score() -> Column:
    return avg(SCORE).alias("mean_epc")


def mean_co2() -> Column:
    return avg(CO2).alias("mean_co2")


def below_c_share() -> Column:
    return avg(col(BELOW_C).cast("int")).alias("below_c_share")
