"""Parser for the artifact registry's JSON Lines log."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count_if,
    desc,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
)

from hearthstat.functions.columns import strip
from hearthstat.operators.running import with_row_number
from hearthstat.operators.sizing import measure, spread

log = logging.getLogger(__name__)

# Variants preserve each value's JSON type, so a mistyped field becomes null instead of invalidating the whole line.
REGISTRY_ENTRY_SCHEMA = (
    "struct<timestamp_utc: variant, kind: variant, path: variant, sha256: variant, "
    "metadata: struct<model: variant, outcome: variant, ok: variant>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_END_SENTINEL = "end of line"


def _cast_if_json_type(value: Column, dtype: str) -> Column:
    """Cast a variant to ``dtype`` if its JSON type matches; otherwise return null."""
    return when(schema_of_variant(value) == dtype.upper(), value.try_cast(dtype))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a typed row. Invalid entries have a null timestamp."""
    # Spark's parser ignores anything after the first JSON value. Wrap the line in an array with a trailing
    # sentinel: parsing the sentinel confirms that the line was exactly one complete value.
    wrapped_json = concat(
        lit("["), "line_text", lit(f', {{"kind": "{_END_SENTINEL}"}}]')
    )
    parsed = lines.where(strip("line_text") != "").select(
        "line_id",
        from_json(
            wrapped_json, f"array<{REGISTRY_ENTRY_SCHEMA}>", _STRICT_JSON_OPTIONS
        ).alias("values"),
    )
    is_complete = (array_size("values") == 2) & (
        _cast_if_json_type(get("values", 1)["kind"], "string") == _END_SENTINEL
    )
    entries = parsed.select(
        "line_id", when(is_complete, get("values", 0)).alias("entry")
    )
    raw_timestamp = _cast_if_json_type(col("entry.timestamp_utc"), "string")
    metadata = col("entry.metadata")
    return entries.select(
        "line_id",
        when(
            raw_timestamp.rlike(_TIMESTAMP_PATTERN),
            raw_timestamp.try_cast("timestamp_ltz"),
        ).alias("timestamp_utc"),
        *(
            _cast_if_json_type(col("entry")[name], "string").alias(name)
            for name in ("kind", "path", "sha256")
        ),
        *(
            _cast_if_json_type(metadata[name], "string").alias(name)
            for name in ("model", "outcome")
        ),
        _cast_if_json_type(metadata["ok"], "boolean").alias("ok"),
    )


def history(lines: DataFrame) -> DataFrame:
    """Return the valid entries, numbered newest first. Log a warning with the count of any rejected lines."""
    observation = Observation()
    is_valid = col("timestamp_utc").isNotNull()
    rejection_metrics = [
        count_if(~is_valid).alias("count"),
        F.min(when(~is_valid, col("line_id"))).alias("first"),
    ]
    entries = measure(
        parse_entries(spread(lines))
        .observe(observation, *rejection_metrics)
        .where(is_valid)
    )
    if observation.get["count"]:
        log.warning(
            "Rejected %(count)d registry lines; the first is line %(first)d",
            observation.get,
        )
    numbered = with_row_number(
        entries,
        "position_no",
        [desc("timestamp_utc"), desc("line_id")],
        use_all_cores=True,
    )
    return numbered.select("line_id", "position_no", *entries.frame.columns[1:])
