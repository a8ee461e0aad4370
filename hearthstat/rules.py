"""Constants that define the study: valid ranges, policy periods and label groupings."""

from __future__ import annotations

from typing import NamedTuple

from hearthstat.schema import (
    AREA,
    BELOW_C,
    CO2,
    ENERGY,
    HEATED_ROOMS,
    FLOOR_HEIGHT,
    POTENTIAL_SCORE,
    ROOMS,
    SCORE,
)

SEED = 42
UNKNOWN = "Unknown"
OTHER_PERIOD = "Other"
OTHER_FUEL = "other"
TEST_SPLIT_MODULUS = 5
NUM_TOP_PROPERTY_TYPES = 5
CLUSTERS, K_MEANS_STARTS = 3, 10

# Outcome columns of the effects analysis, keyed by the names used in its output tables.
OUTCOMES = {"epc": SCORE, "co2": CO2, "below_c": BELOW_C}

# Energy bands from best to worst, and the minimum score for band C.
RATINGS = ("A", "B", "C", "D", "E", "F", "G")
BAND_C_MIN_SCORE = 69

# Inclusive bounds for plausible measurements. Statistical modelling also excludes very large homes.
PLAUSIBLE_BOUNDS = {
    SCORE: (1, 100),
    POTENTIAL_SCORE: (1, 100),
    AREA: (20, 1000),
    ENERGY: (50, 5000),
    CO2: (0, 30),
    ROOMS: (1, 20),
    HEATED_ROOMS: (1, 20),
    FLOOR_HEIGHT: (2, 4),
}
STRICT_BOUNDS = PLAUSIBLE_BOUNDS | {AREA: (20, 500)}

STUDY_YEARS = (2008, 2025)
LAST_CORE_YEAR = 2021
# Cutoff years for the minimum standard for rented homes and the wave of local climate declarations.
POLICY_CUT_YEARS = (2018, 2020)

OWNER_OCCUPIED = "Owner-occupied"
PRIVATELY_RENTED = "Rented (private)"


class YearRange(NamedTuple):
    """A labelled range of years. Both bounds are inclusive, and None means unbounded."""

    label: str
    first: int | None
    last: int | None


# The national energy efficiency programmes, in chronological order.
POLICY_PERIODS = (
    YearRange("Pre-GreenDeal", 2008, 2012),
    YearRange("GreenDeal-ECO1", 2013, 2015),
    YearRange("ECO2", 2016, 2018),
    YearRange("MEES", 2019, 2020),
    YearRange("Post-Strategy", 2021, 2025),
)
PERIOD_LABELS = tuple(period.label for period in POLICY_PERIODS)
PERIOD_BY_ORDER = dict(enumerate(PERIOD_LABELS, 1))

# The twelve construction age groups used in the report, in chronological order.
REPORT_AGE_GROUPS = (
    "Pre-1900",
    "1900-1929",
    "1930-1949",
    "1950-1966",
    "1967-1975",
    "1976-1982",
    "1983-1990",
    "1991-1995",
    "1996-2002",
    "2003-2006",
    "2007-2011",
    "2012-2021",
)

# The eight age groups used in housing profiles, each mapped to the official age bands it covers.
OFFICIAL_AGE_BAND_MARKER = "England and Wales"
PROFILE_AGE_GROUPS = {
    YearRange("Pre-1900", None, 1899): ("before 1900",),
    YearRange("1900-1929", 1900, 1929): ("1900-1929",),
    YearRange("1930-1949", 1930, 1949): ("1930-1949",),
    YearRange("1950-1966", 1950, 1966): ("1950-1966",),
    YearRange("1967-1975", 1967, 1975): ("1967-1975",),
    YearRange("1976-1990", 1976, 1990): ("1976-1982", "1983-1990"),
    YearRange("1991-2002", 1991, 2002): ("1991-1995", "1996-2002"),
    YearRange("2003 onwards", 2003, None): (
        "2003-2006",
        "2007-2011",
        "2012-2021",
        "2022 onwards",
    ),
}

# Fuel groups and the lower-case keywords that identify them in free text. The first match wins.
FUEL_KEYWORDS = {
    "gas": ("gas",),
    "electricity": ("electric",),
    "oil": ("oil",),
    "lpg": ("lpg", "liquefied petroleum"),
    "biomass/wood": ("biomass", "wood", "pellet"),
    "heat pump": ("heat pump",),
    "community_heat": ("community", "district"),
}
UNMATCHED_FUEL_LABEL = "other/unknown"

# Strings that represent a missing value in the publisher's CSV files.
MISSING_MARKERS = ("", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan")
