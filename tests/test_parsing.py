"""Fuzz date, CSV and JSON parsing against the standard library using randomly mutated text."""

import csv
import json
import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, transform, when

from hearthstat.functions.certificates import add_derived_columns
from hearthstat.functions.columns import parse_iso_date
from hearthstat.functions.csv_text import (
    decimal_number,
    is_well_formed_record,
    split_raw_fields,
    unquote,
)
from hearthstat.operators.sizing import create_small_df
from hearthstat.rules import MISSING_MARKERS
from hearthstat.schema import CERTIFICATE_SCHEMA, to_ddl
from hearthstat.sources.csv_files import read_csv_parts, write_csv_parts
from hearthstat.sources.registry import parse_entries
from tests.comparing import assert_same_rows, collect_rows


def mutate_texts(texts, alphabet, count=4_000):
    """Return the texts plus distinct variants with up to three characters replaced, inserted or deleted."""
    rng, variants = random.Random(0), set(texts)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def assert_matches_reference_parser(spark, texts, expression, parse):
    def try_parse(text):
        try:
            return parse(text)
        except (ValueError, csv.Error):
            return None

    actual_df = create_small_df(spark, zip(texts), "text string").select(
        "text", expression
    )
    assert dict(actual_df.collect()) == {text: try_parse(text) for text in texts}


@pytest.mark.parametrize(
    ("years", "period"),
    [
        ((2008, 2012), "Pre-GreenDeal"),
        ((2013, 2015), "GreenDeal-ECO1"),
        ((2016, 2018), "ECO2"),
        ((2019, 2020), "MEES"),
        ((2021, 2025), "Post-Strategy"),
        ((1, 1999, 2007, 2026, None), None),
    ],
)
def test_policy_period_bounds_are_inclusive(spark, years, period):
    df = add_derived_columns(
        create_small_df(spark, zip(years), "lodgement_year int"), "policy_period"
    )
    assert {row.policy_period for row in df.collect()} == {period}


def test_iso_dates(spark):
    def parse(text):
        parsed_date = date.fromisoformat(text)
        return parsed_date if parsed_date.isoformat() == text else None

    texts = mutate_texts(
        ["2020-02-29", "1900-02-28", "2015-12-31", "0001-01-01"], "0123459-+ T\n"
    )
    assert_matches_reference_parser(spark, texts, parse_iso_date("text"), parse)


def test_decimal_numbers(spark):
    texts = mutate_texts(["12.5", "-1e3", ".5", "7"], "019.eE+-dfx ,")
    assert_matches_reference_parser(
        spark,
        texts,
        decimal_number(col("text")),
        lambda text: None if " " in text else float(text),
    )


def test_csv_fields(spark):
    def parse(text):
        (fields,) = csv.reader([text], strict=True)
        # The standard library accepts quotes inside unquoted fields, so reject them here.
        field_patterns = (
            f"""("{re.escape(f.replace('"', '""'))}"|{re.escape(f.replace('"', "?"))})"""
            for f in fields
        )
        return (
            (fields or [""]) if re.fullmatch(",".join(field_patterns), text) else None
        )

    line = col("text")
    fields = when(
        is_well_formed_record(split_raw_fields(line), line),
        transform(split_raw_fields(line), unquote),
    )
    assert_matches_reference_parser(
        spark,
        mutate_texts(['a,"b,c","d""e",', '"",é', "x"], '",\\ é\U0001f3e0'),
        fields,
        parse,
    )


def test_csv_parts_round_trip_arbitrary_strings_and_numbers(spark, tmp_path):
    rng = random.Random(0)

    def random_value(dtype):
        if dtype == "double":
            return rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300)
        text = "".join(
            rng.choices(
                "\",\\\n\r\t #'aé\x00\ufeff\u2028\U0001f3e0", k=rng.randint(0, 5)
            )
        )
        return None if text in MISSING_MARKERS else text

    rows = [tuple(map(random_value, CERTIFICATE_SCHEMA.values())) for _ in range(1_000)]
    write_csv_parts(
        create_small_df(spark, rows, to_ddl(CERTIFICATE_SCHEMA)),
        str(tmp_path / "parts"),
    )
    assert_same_rows(
        collect_rows(read_csv_parts(spark, str(tmp_path / "parts"))), rows, tolerance=0
    )


def parse_registry_entry(text):
    def get_typed_field(obj, key, expected_type):
        return (
            obj.get(key)
            if isinstance(obj, dict) and isinstance(obj.get(key), expected_type)
            else None
        )

    try:
        entry = json.loads(text)
        raw_timestamp = get_typed_field(entry, "timestamp_utc", str) or ""
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)",
            raw_timestamp,
        ):
            return None
        timestamp = (
            datetime.fromisoformat(raw_timestamp).astimezone(UTC).replace(tzinfo=None)
        )
    except ValueError:
        return None
    metadata_values = [
        get_typed_field(entry.get("metadata"), *field)
        for field in (("model", str), ("outcome", str), ("ok", bool))
    ]
    return (
        timestamp,
        *(get_typed_field(entry, key, str) for key in ("kind", "path", "sha256")),
        *metadata_values,
    )


def test_registry_lines(spark):
    valid_lines = [
        '{"timestamp_utc": "2024-05-01T10:00:00.5+02:00", "kind": "a\\u00e9\\"", "metadata": {"ok": true, "n": [1]}}',
        '{"path": "p", "metadata": {"model": "m", "x": 1, "x": 2e999}, "timestamp_utc": "2025-12-31T23:59:59Z"}',
    ]
    lines = list(enumerate(mutate_texts(valid_lines, '{}[]",:\\ 1e')))
    actual_df = parse_entries(
        create_small_df(spark, lines, "line_id bigint, line_text string")
    ).dropna(subset="timestamp_utc")
    assert_same_rows(
        collect_rows(actual_df),
        [
            (line_id, *entry)
            for line_id, text in lines
            if (entry := parse_registry_entry(text))
        ],
    )
