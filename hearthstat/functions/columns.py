"""General-purpose column expressions. None raises on malformed input, with or without ANSI mode."""

from __future__ import annotations

import json
import operator
import sys
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    lit,
    nanvl,
    nullif,
    try_divide,
    unix_seconds,
    when,
)

from hearthstat.rules import YearRange

_MAX_WHITESPACE_CODE_POINT = 0x3000
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(column: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(column).cast("double")) <= sys.float_info.max


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return when(is_finite(column), as_column(column).cast("double"))


def nan_to_null(column: Column | str) -> Column:
    return nanvl(column, lit(None).cast("double"))


def within_bounds(bounds: Mapping[str, tuple[float, float]]) -> Column:
    """Check that every named column is within its inclusive bounds. Null and NaN never pass."""
    return all_of(col(name).between(low, high) for name, (low, high) in bounds.items())


def strip(column: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` would leave tabs and line breaks."""
    return btrim(column, lit(WHITESPACE))


def parse_iso_date(column: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would accept '2014-06'."""
    text = as_column(column).cast("string")
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date; ``to_date`` would use the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN that returns the value of the first true condition, or null if none is true."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(None) if case_expr is None else case_expr


def year_range_label(year: Column | str, year_ranges: Iterable[YearRange]) -> Column:
    """Return the label of the first range containing the year, or null if there is none."""
    year = as_column(year)

    def contains_year(year_range: YearRange) -> Column:
        meets_lower_bound = (
            year.isNotNull() if year_range.first is None else year >= year_range.first
        )
        return (
            meets_lower_bound
            if year_range.last is None
            else meets_lower_bound & (year <= year_range.last)
        )

    return first_match(
        (contains_year(year_range), year_range.label) for year_range in year_ranges
    )


def keyword_label(text: Column, keywords: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label with a keyword that occurs in the text, or null if there is none."""
    return first_match(
        (any_of(map(text.contains, words)), label) for label, words in keywords.items()
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array, sent to Spark as a single literal instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def position_in(column: Column | str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of the value in a short list of labels, or null if not found."""
    position = array_position(array_literal(labels, "string"), as_column(column))
    return nullif(position, lit(0)).cast("int")


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hash skips nulls, so null indicators are hashed as well."""
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return expr(f"xxhash64({seed:d}L, {hash_args})")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
