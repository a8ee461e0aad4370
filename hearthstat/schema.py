"""Column names and schemas for the pipeline's input and output tables."""

from __future__ import annotations

from collections.abc import Mapping

KEY = "lmk_key"
DWELLING_ID = "building_reference_number"
AUTHORITY = "local_authority"
AUTHORITY_LABEL = "local_authority_label"
LODGEMENT_DATE = "lodgement_date"
RATING = "current_energy_rating"
SCORE = "current_energy_efficiency"
POTENTIAL_SCORE = "potential_energy_efficiency"
ENERGY = "energy_consumption_current"
CO2 = "co2_emissions_current"
AREA = "total_floor_area"
PROPERTY_TYPE = "property_type"
ROOMS = "number_habitable_rooms"
HEATED_ROOMS = "number_heated_rooms"
FLOOR_HEIGHT = "floor_height"

YEAR = "lodgement_year"
PERIOD = "policy_period"
PERIOD_ORDER = "period_order"
FUEL = "main_fuel_std"
TENURE = "tenure_std"
AGE_BAND = "age_band_std"
EFFICIENCY_GAP = "efficiency_gap"
BAND_SCORE = "epc_band_score"
BELOW_C = "below_c"
HAS_GAS = "has_mains_gas"
LOG_AREA = "log_floor_area"
NEW_BUILD_SHARE = "new_build_share"

# Categorical features that describe a dwelling in the models.
DWELLING_FACTORS = (PROPERTY_TYPE, AGE_BAND, TENURE, FUEL)
# Sort key for deliveries of the same certificate; the greatest value is the latest delivery.
DELIVERY_ORDER = ("received_at", "delivery_id")

CERTIFICATE_SCHEMA = {
    KEY: "string",
    DWELLING_ID: "string",
    "postcode": "string",
    "posttown": "string",
    "county": "string",
    AUTHORITY: "string",
    AUTHORITY_LABEL: "string",
    LODGEMENT_DATE: "string",
    RATING: "string",
    "potential_energy_rating": "string",
    SCORE: "double",
    POTENTIAL_SCORE: "double",
    ENERGY: "double",
    "energy_consumption_potential": "double",
    CO2: "double",
    "co2_emissions_potential": "double",
    "co2_emiss_curr_per_floor_area": "double",
    AREA: "double",
    PROPERTY_TYPE: "string",
    "built_form": "string",
    "construction_age_band": "string",
    ROOMS: "double",
    HEATED_ROOMS: "double",
    FLOOR_HEIGHT: "double",
    "mechanical_ventilation": "string",
    "main_fuel": "string",
    "main_heating_controls": "string",
    "low_energy_lighting": "double",
    "mains_gas_flag": "string",
    "tenure": "string",
    "transaction_type": "string",
}
NUMERIC_COLUMNS = tuple(
    name for name, dtype in CERTIFICATE_SCHEMA.items() if dtype == "double"
)

_LABEL_TABLE_SCHEMA = {"raw_label": "string", "standard_label": "string"}
INPUT_SCHEMAS = {
    "certificates": CERTIFICATE_SCHEMA,
    "certificate_feed": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        **CERTIFICATE_SCHEMA,
    },
    "archive_listing": {
        "archive_name": "string",
        "size_bytes": "bigint",
        "header_line": "string",
    },
    "archive_lines": {
        "line_id": "bigint",
        "archive_name": "string",
        "line_text": "string",
    },
    "archive_zips": {"archive_name": "string", "zip_bytes": "binary"},
    "artifact_log": {"line_id": "bigint", "line_text": "string"},
    "authorities": {
        AUTHORITY: "string",
        "authority_name": "string",
        "in_study": "boolean",
    },
    "fuel_labels": _LABEL_TABLE_SCHEMA,
    "tenure_labels": _LABEL_TABLE_SCHEMA,
    "age_labels": _LABEL_TABLE_SCHEMA,
    "period_rules": {
        "rule_id": "bigint",
        "scheme": "string",
        "period_label": "string",
        "first_year": "int",
        "last_year": "int",
    },
}

# Certificate columns used by the study region analyses.
STUDY_COLUMNS = (
    KEY,
    DWELLING_ID,
    "postcode",
    AUTHORITY,
    AUTHORITY_LABEL,
    LODGEMENT_DATE,
    RATING,
    SCORE,
    "potential_energy_rating",
    POTENTIAL_SCORE,
    ENERGY,
    CO2,
    AREA,
    PROPERTY_TYPE,
    "built_form",
    "construction_age_band",
    "main_fuel",
    "mains_gas_flag",
    "tenure",
    "transaction_type",
    ROOMS,
    HEATED_ROOMS,
    FLOOR_HEIGHT,
    "mechanical_ventilation",
    "main_heating_controls",
)
CLEAN_SCHEMA = {
    **{name: CERTIFICATE_SCHEMA[name] for name in STUDY_COLUMNS},
    LODGEMENT_DATE: "date",
    YEAR: "int",
    FUEL: "string",
    TENURE: "string",
    AGE_BAND: "string",
    EFFICIENCY_GAP: "double",
    BAND_SCORE: "int",
    HAS_GAS: "boolean",
    "is_electric_heat": "boolean",
    BELOW_C: "boolean",
}

# Columns that are too sparse to impute, and imputed columns that get a missing-value indicator.
SPARSE_COLUMNS = (FLOOR_HEIGHT, "main_heating_controls")
MISSING_INDICATOR_COLUMNS = (
    ROOMS,
    HEATED_ROOMS,
    "mains_gas_flag",
    "mechanical_ventilation",
    "tenure",
)
MODEL_SCHEMA = {
    **{
        name: dtype
        for name, dtype in CLEAN_SCHEMA.items()
        if name not in SPARSE_COLUMNS
    },
    **{f"{name}_missing": "int" for name in MISSING_INDICATOR_COLUMNS},
    LOG_AREA: "double",
    PERIOD: "string",
    NEW_BUILD_SHARE: "double",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def as_column_name(label: str) -> str:
    """A label such as 'Pre-GreenDeal' in the form that it takes inside a column name."""
    return label.lower().replace("-", "_")
