"""Certificate CSV I/O: parse raw lines using their archive's header, and read and write compressed part files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    btrim,
    col,
    exists,
    explode,
    get,
    lit,
    lower,
    transform,
    when,
)

from hearthstat.functions.columns import array_literal, first_match, holds
from hearthstat.functions.csv_text import (
    decimal_number,
    unquote_field,
    is_well_formed_record,
    present_text,
    split_raw_fields,
    unquote,
)
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import measure, spread
from hearthstat.schema import CERTIFICATE_SCHEMA, NUMERIC_COLUMNS, to_ddl

LOADED = "loaded"
EMPTY = "empty"
NO_HEADER = "no_header"
BAD_QUOTE = "bad_quote"
FIELD_COUNT = "field_count"

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def classify_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Add an ``outcome`` column to each line: ``LOADED`` or the rejection reason.

    Loaded lines also get ``texts``: the certificate fields in schema order, null where missing.
    Each header is resolved to field positions once, so all column layouts are parsed in a single pass.
    """
    line = col("line_text")
    header = btrim("header_line", lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    header_names = transform(
        split_raw_fields(header), lambda name: lower(unquote(name))
    )
    expected_names = array_literal(CERTIFICATE_SCHEMA, "string")
    layouts = listing.select("archive_name", header_names.alias("names")).select(
        "archive_name",
        array_size("names").alias("width"),
        transform(
            expected_names, lambda name: (array_position("names", name) - 1).cast("int")
        ).alias("positions"),
    )
    outcome = first_match(
        [
            (line == "", EMPTY),
            (col("width").isNull(), NO_HEADER),
            (~is_well_formed_record(col("fields"), line), BAD_QUOTE),
            (array_size("fields") != col("width"), FIELD_COUNT),
        ]
    )
    field_values = transform(
        "positions", lambda position: unquote_field(get("fields", position))
    )
    return (
        join_lookup(spread(lines), measure(layouts), ["archive_name"])
        .withColumn("fields", split_raw_fields(line))
        # The explode blocks predicate pushdown, which would make downstream filters split the line again.
        .withColumn("outcome", explode(array(outcome.otherwise(LOADED))))
        .select(
            *lines.columns,
            "outcome",
            when(col("outcome") == LOADED, field_values).alias("texts"),
        )
    )


def with_certificate_columns(classified_lines: DataFrame) -> DataFrame:
    """Expand ``texts`` into typed certificate columns, which are null for rejected lines."""
    raw_columns = {
        name: col("texts")[index] for index, name in enumerate(CERTIFICATE_SCHEMA)
    }
    typed_columns = {
        name: decimal_number(text) if name in NUMERIC_COLUMNS else text
        for name, text in raw_columns.items()
    }
    return classified_lines.withColumns(typed_columns).drop("texts")


def has_unparseable_number() -> Column:
    """Return whether a classified line has a non-null numeric field that cannot be parsed as a number."""
    numeric_fields = array(
        *(
            col("texts")[index]
            for index, name in enumerate(CERTIFICATE_SCHEMA)
            if name in NUMERIC_COLUMNS
        )
    )
    return holds(
        exists(
            numeric_fields,
            lambda text: text.isNotNull() & decimal_number(text).isNull(),
        )
    )


def write_csv_parts(certificates: DataFrame, folder: str) -> None:
    """Write one gzip-compressed file with a header per partition. Nulls become empty fields."""
    certificates.write.options(**_CSV_OPTIONS, compression="gzip", lineSep="\n").csv(
        folder
    )


def read_csv_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read compressed or uncompressed part files that contain the certificate columns in schema order.

    Multiline fields are supported. Unparseable numbers become null; a header mismatch fails the job.
    """
    reader = spark.read.schema(to_ddl(dict.fromkeys(CERTIFICATE_SCHEMA, "string")))
    raw_df = reader.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        folder
    )
    parsers = {
        name: decimal_number if name in NUMERIC_COLUMNS else present_text
        for name in CERTIFICATE_SCHEMA
    }
    return raw_df.select(
        *(parse(col(name)).alias(name) for name, parse in parsers.items())
    )
