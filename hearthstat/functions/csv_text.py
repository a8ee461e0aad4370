"""Expressions for parsing CSV records stored in a string column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. The publisher's files
have different schemas and malformed lines must be quarantined, so fields are split with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from hearthstat.functions.columns import array_literal
from hearthstat.rules import MISSING_MARKERS

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_raw_fields(line: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first unclosed or unexpected quote."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)


def is_well_formed_record(fields: Column, line: Column) -> Column:
    """Check that ``split_raw_fields`` consumed the whole line, which means its quoting is valid."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def present_text(text: Column) -> Column:
    """Return the text, or null if it is a missing-value marker."""
    # Across many columns, the code generated for ``isin`` exceeds the JVM's size limit for compilation.
    return when(~array_contains(array_literal(MISSING_MARKERS, "string"), text), text)


def unquote_field(field: Column) -> Column:
    """Unquote a raw field, returning null for a quoted or unquoted missing-value marker."""
    return when(
        ~field.isin(*MISSING_MARKERS, *(f'"{marker}"' for marker in MISSING_MARKERS)),
        unquote(field),
    )


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid. A plain cast would accept '5d' and ' 5'."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
