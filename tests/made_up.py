"""Test input tables. All names, addresses, archives and log lines are synthetic, including the malformed ones."""

import csv
import io
import json
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from hearthstat.schema import CERTIFICATE_SCHEMA, INPUT_SCHEMAS, NUMERIC_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

AUTHORITIES = [
    ("Z1", "Ashby", True),
    ("Z2", "Brayford", True),
    ("Z3", "Colne, City of", True),
    ("Z4", "Dunmere", True),
    ("Z5", "Elsworth", True),
    ("Z6", "Elsworth", True),
    ("Z7", "Farleigh", False),
    ("Z8", "Gorsey", False),
]
LOOKUPS = {
    "authorities": AUTHORITIES,
    "fuel_labels": [
        ("mains gas", "gas"),
        ("electricity", "electricity"),
        ("LPG", "lpg"),
        ("oil", "oil"),
    ],
    "tenure_labels": [
        ("owner-occupied", "Owner-occupied"),
        ("rental", "Rented (private)"),
        ("it's \\ let", "Let"),
    ],
    "age_labels": [
        ("England and Wales: 2012 onwards", "England and Wales: 2012-2021"),
        ("old", "1850"),
    ],
    "period_rules": [
        (3, "overlapping", "late", 2015, None),
        (1, "overlapping", "middle", 2012, 2017),
        (2, "gappy", "≤2010", None, 2010),
        (4, "gappy", "Other", 2020, 2020),
        (5, "open", "always", None, None),
        (6, "backwards", "never", 2020, 2010),
    ],
}

_AGE_BANDS = [
    "before 1900",
    "1900-1929",
    "1950-1966",
    "1983-1990",
    "2012 onwards",
    "2022 onwards",
]
_TYPE_EFFECTS = {
    "House": 0,
    "Flat": 6,
    "Bungalow": -3,
    "Maisonette": 2,
    "Park home": -9,
    "Étage": 1,
}
_FUEL_EFFECTS = {
    "mains gas": 4,
    "electricity": -5,
    "oil": -2,
    "LPG": -6,
    "lpg": -6,
    "Wood pellets": 0,
    "Boiler": 0,
}
_EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.0,
    0.5,
    1.0,
    20.0,
    30.0,
    68.5,
    100.0,
    1000.0,
]
_EDGE_CASE_STRINGS = [
    None,
    None,
    None,
    "",
    " ",
    "N/A",
    "NO DATA!",
    "b",
    "\U0001f3e0",
    "\uff41",
]
EDGE_CASE_DATES = [
    *(
        "2020-02-30",
        "2021-02-29",
        "2020-02-29",
        "31/03/2015",
        "2014-06",
        "20170412",
        "2015-1-05",
        "0000-01-01",
    ),
    *(
        " 2015-01-05",
        "2015-01-05\n",
        "2015-01-05T10:00:00",
        "2015-01-5 ",
        "+015-01-05",
        "２０１５-01-05",
        "2015-13-01",
    ),
    *(
        "2007-12-31",
        "2008-01-01",
        "2025-12-31",
        "2026-01-01",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
    ),
]
LONG_NOTE = 'zone 1, "naïve" \\ sensor\nsecond line\r\n' * 300
_EDGE_CASE_VALUES = {
    "lodgement_date": EDGE_CASE_DATES,
    "construction_age_band": [
        "1899",
        "1900",
        "2003",
        "0" * 30 + "1950",
        "9" * 25,
        "PRE-war",
        "\told\n",
        "١٩٥٠",
    ],
    "transaction_type": ["\tNew Dwelling ", "NEW DWELLING\n", "new  dwelling"],
    "local_authority_label": ["ASHBY", "Ashby "],
    "local_authority": ["Z99"],
    "mains_gas_flag": ["y", "Y "],
    "tenure": ["it's \\ let", "Rental"],
    "main_heating_controls": [
        LONG_NOTE,
        '"',
        '""',
        "\\",
        '\\"',
        "#1",
        " padded ",
        "a\rb",
        "\n",
        "a\x00b",
    ],
}


def make_certificate(key="k", **changes):
    """Build a realistic certificate in the study region, with `changes` overriding the defaults."""
    return dict.fromkeys(CERTIFICATE_SCHEMA) | {
        "lmk_key": str(key),
        "building_reference_number": f"0{key}",
        "local_authority": "Z1",
        "local_authority_label": "Ashby",
        "lodgement_date": "2010-05-01",
        "current_energy_rating": "D",
        "current_energy_efficiency": 60.0,
        "potential_energy_efficiency": 100.0,
        "energy_consumption_current": 250.0,
        "co2_emissions_current": 3.5,
        "total_floor_area": 80.0,
        "property_type": "House",
        "construction_age_band": "England and Wales: 1950-1966",
        "number_habitable_rooms": 4.0,
        "number_heated_rooms": 4.0,
        "floor_height": 2.4,
        "main_fuel": "mains gas",
        "mains_gas_flag": "Y",
        "tenure": "owner-occupied",
        "transaction_type": "marketed sale",
        **changes,
    }


def make_delivery(delivery_id, offset_hours, key="k", **changes):
    received_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=offset_hours)
    return make_certificate(key, **changes) | {
        "delivery_id": delivery_id,
        "received_at": received_at,
    }


def make_random_certificate(key, rng):
    """Build a realistic random certificate whose score depends on its property attributes, year and authority."""
    authority_index = rng.randrange(len(AUTHORITIES))
    age_index = rng.randrange(6)
    year = rng.randint(2008, 2025)
    property_type = rng.choice(list(_TYPE_EFFECTS))
    fuel = rng.choice(list(_FUEL_EFFECTS))
    area = round(rng.lognormvariate(4.4, 0.4), 1)
    authority_effect = authority_index + (year - 2008) * (authority_index % 3) / 3
    score = round(
        50
        + 3 * age_index
        + _TYPE_EFFECTS[property_type]
        + _FUEL_EFFECTS[fuel]
        + authority_effect
        - area / 40
        + rng.gauss(0, 4)
    )
    return make_certificate(
        key,
        building_reference_number=f"{rng.randrange(600):0{rng.choice([3, 5])}d}",
        local_authority=AUTHORITIES[authority_index][0],
        local_authority_label=AUTHORITIES[authority_index][1],
        lodgement_date=f"{year}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
        current_energy_rating=rng.choice("BCDEFG"),
        current_energy_efficiency=float(score),
        potential_energy_efficiency=float(score + rng.randint(-1, 20)),
        energy_consumption_current=float(round(620 - 5.5 * score + rng.gauss(0, 30))),
        co2_emissions_current=round(area * (110 - score) / 1000, 1),
        co2_emiss_curr_per_floor_area=float(110 - score + rng.randint(-9, 9)),
        total_floor_area=area,
        property_type=property_type,
        construction_age_band=f"England and Wales: {_AGE_BANDS[age_index]}",
        number_habitable_rooms=float(area // 25 + rng.randint(0, 2)),
        number_heated_rooms=float(rng.randint(1, 6)),
        main_fuel=fuel,
        mains_gas_flag=rng.choice("YYN"),
        tenure=rng.choice(["owner-occupied", "rental", "social"]),
        transaction_type=rng.choice(["new dwelling", "marketed sale", "rental"]),
    )


def _inject_edge_cases(row, rng):
    for column in list(CERTIFICATE_SCHEMA)[1:]:
        if column != "energy_consumption_potential" and rng.random() < 0.02:
            row[column] = rng.choice(
                _EDGE_CASE_NUMBERS if column in NUMERIC_COLUMNS else _EDGE_CASE_STRINGS
            )
    return row


def to_csv_line(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def _generate_archive_tables(rows, rng):
    columns_by_archive = {
        "domestic-Z1-Ashby.zip": list(CERTIFICATE_SCHEMA),
        "domestic-Z7-Farleigh.zip": ["extra", *reversed(CERTIFICATE_SCHEMA)],
        "domestic-2020.zip": ["total_floor_area", "lmk_key", "tenure"],
    }
    listing = [
        (name, 100, ",".join(columns).upper())
        for name, columns in columns_by_archive.items()
    ]
    edge_case_names = [
        "domestic-2025-11.zip",
        "domestic-0.zip",
        "domestic-0007.x.zip",
        "domestic-20251.zip",
    ]
    edge_case_names += [
        "Domestic-2019.zip",
        "non-domestic-2019.zip",
        "domestic-2019.zip.part",
        "domestic-Z2.zip",
    ]
    listing += [
        (name, None, None)
        for name in [
            *edge_case_names,
            "domestic-.zip",
            "domestic-Z2-.zip",
            "domestic-２０１９.zip",
        ]
    ]

    lines = []
    for row in rows:
        name = rng.choice(list(columns_by_archive))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines.append(
            (
                name,
                to_csv_line(
                    [row.get(column) for column in columns_by_archive[name]], quoting
                ),
            )
        )
    numeric_strings = [
        "1e2",
        "+.5",
        "5.",
        "-1E-1",
        " 5",
        "5d",
        "0x1F",
        "1,5",
        "Infinity",
        ".",
        "e5",
        '"7"',
        '"N/A"',
        "٥",
    ]
    edge_case_lines = [
        '1,k,"open',
        '1,k,a"b',
        '1,k,"a"b',
        '1,k, "a"',
        "1,k",
        "1,k,a,",
        "",
        " ",
        ",,",
        '"","",""',
        '1,k,"a\\"',
    ]
    lines += [
        ("domestic-2020.zip", text)
        for text in [
            *(f"{value},k,None" for value in numeric_strings),
            *edge_case_lines,
        ]
    ]
    lines += [
        ("domestic-2025-11.zip", "1,2"),
        ("unlisted.zip", '"'),
        ("unlisted.zip", ""),
    ]
    return {
        "archive_listing": listing,
        "archive_lines": [
            (line_number, *line) for line_number, line in enumerate(lines)
        ],
    }


def _generate_artifact_log(rng):
    def make_entry(timestamp, **fields):
        return json.dumps(
            {
                "timestamp_utc": timestamp,
                "kind": "table",
                "path": 'tables/naïve "x".csv',
            }
            | fields
        )

    valid_entry = make_entry(
        "2024-05-01T10:00:00+00:00", sha256=None, metadata={"ok": False, "model": "m"}
    )
    lines = [
        make_entry(f"2024-06-{rng.randint(1, 30):02d}T08:00:00.25+02:00", sha256="ab")
        for _ in range(250)
    ]
    lines += [
        valid_entry,
        valid_entry,
        f"  {valid_entry} ",
        "",
        " \t",
        valid_entry[:-1],
        valid_entry[:30],
        f"{valid_entry} x",
        valid_entry + valid_entry,
        f"[{valid_entry}]",
    ]
    lines += [
        f"{valid_entry},{valid_entry}",
        "null",
        "7",
        "{}",
        valid_entry.replace('"', "'"),
        valid_entry.replace("timestamp", "Timestamp"),
    ]
    lines += map(
        make_entry,
        [
            "2024-02-30T00:00:00Z",
            "2024-05-01T10:00:00",
            "2024-05-01",
            "2025-01-01T00:00:00Z",
            None,
            5,
        ],
    )
    lines += [
        make_entry("2024-05-01T04:30:00.000001-05:30", metadata=value)
        for value in (None, {}, {"Model": "m"}, [1])
    ]
    return list(enumerate(lines))


def generate_edge_case_tables():
    rng = random.Random(7)
    rows = [
        _inject_edge_cases(make_random_certificate(rng.randrange(2_000), rng), rng)
        for _ in range(900)
    ]
    for column, values in _EDGE_CASE_VALUES.items():
        rows += [
            make_random_certificate(rng.randrange(2_000), rng) | {column: value}
            for value in values
        ]
    rows += [
        make_certificate("tied", total_floor_area=area)
        for area in (math.nan, 70.0, None, 90.0)
    ]
    rows += [
        make_certificate(f"dated {date}", lodgement_date=date)
        for date in EDGE_CASE_DATES
    ]

    keys = (
        [row["lmk_key"] for row in rows[:40]]
        + ["hot"] * 40
        + [f"new{i}" for i in range(40)]
    )
    feed = [
        make_delivery(
            delivery_id,
            rng.randrange(90),
            **(_inject_edge_cases(dict(row), rng) | {"lmk_key": rng.choice(keys)}),
        )
        for delivery_id, row in enumerate(rows[-300:])
    ]
    certificates = (
        rows
        + rows[:20]
        + [make_certificate("hot", lodgement_date="2019-03-03")] * (len(rows) // 2)
    )
    rng.shuffle(certificates)
    return {
        "certificates": certificates,
        "certificate_feed": feed + feed[::7],
        "artifact_log": _generate_artifact_log(rng),
        **_generate_archive_tables(rows[-200:], rng),
    }


def write_rows(path, table_name, rows):
    """Write rows (dicts, or tuples in schema order) to a single Parquet file using the named input table's schema."""
    columns = INPUT_SCHEMAS[table_name]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write each input table as a single-file Parquet directory. Omitted tables use their `LOOKUPS` rows or are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(
            folder / f"{name}.parquet" / "part-0.parquet",
            name,
            (LOOKUPS | tables).get(name, []),
        )
    return str(folder)
