"""Generate raw tables with deliberately malformed values. All data is synthetic.

The data is skewed: one provider and one diagnosis group account for about a third of the rows. Many rows are exact
duplicates.
"""

import random

from tests.support import VINTAGES
from wardlens.sources.raw import RAW_TABLES

PROVIDER_KEYS = [f"{number:06d}" for number in range(10001, 10030)]
MALFORMED_KEYS = [
    "10002",
    " 10003 ",
    "10004.0",
    "010005-01",
    "010006\t",
    "\u00a0010007",
    "01a008",
    "01A008",
    "",
    "  ",
    None,
]
NUMBERS = ["1", "2.5", " 12.25 ", "0", "-3.5", "1.25E+02", "+4", ".5", "7.", "40", "40"]
COUNTS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "11",
    "12.0",
    "2.5",
    "0.5",
    "0.4",
    "0",
    "-3",
    " 6 ",
    "1e1",
]
INVALID_NUMBERS = [
    "Not Available",
    "",
    " ",
    "1,234",
    "$12.50",
    "71%",
    "<11",
    "NaN",
    "Infinity",
    "1d",
    "1_0",
    "\t5",
    "1e999",
    None,
]
DATES = [
    "2021-07-01",
    "07/01/2021",
    "7/1/2021",
    " 12/31/2020 ",
    "02/30/2021",
    "2021-7-1",
    "7/1/21",
    "Q3 2021",
    None,
]
FOOTNOTE_CODES = [
    "1",
    " 1 ",
    "22",
    "5",
    "05",
    "1, 22",
    "1,1",
    "22,",
    "",
    "99",
    None,
    None,
    None,
]
TEXT_VALUES = [
    "Alder",
    "alder",
    " Alder ",
    "Birch",
    "Érable",
    "Ωmega",
    "\U0001f3e5 Ward",
    "Ａ",
    "",
    " ",
    "Tab\t",
    None,
]
PHONES = (
    [f"(100) 555-01{number:02d}" for number in range(60)]
    + ["0000000000", "555", ""]
    + [None] * 300
)
ADDRESSES = [
    f"{number} Elm {suffix}" for number in range(60) for suffix in ("Way", "WAY")
] + ["", None] * 20

VALUE_POOLS = {
    "facility_id": PROVIDER_KEYS + MALFORMED_KEYS + PROVIDER_KEYS[:1] * 20,
    "rndrng_prvdr_ccn": PROVIDER_KEYS[:25]
    + MALFORMED_KEYS
    + ["777777"]
    + PROVIDER_KEYS[:1] * 18,
    "address": ADDRESSES,
    "phone_number": PHONES,
    "telephone_number": PHONES,
    "zip_code": ["00100", " 00100", "", None],
    "state": ["QA", "QB", "qa", None],
    "hospital_type": ["General Acute"] * 6 + [None],
    "hospital_ownership": [
        "Government - County",
        "GOVERNMENT",
        "Non-Government",
        "Intertribal",
        "Private",
        None,
    ],
    "emergency_services": ["Yes"] * 6 + ["No"],
    "measure_id": [
        "MORT_A",
        "mort_b",
        " READM_A ",
        "readm_b",
        "X_MORT",
        "SHARED",
        "",
        None,
    ],
    "hcahps_measure_id": [
        "H_STAR_RATING",
        "h_star_rating",
        "H_HSP_RATING_STAR_RATING",
        "H_X_STAR-RATING",
        "H_RECMND_DY",
        "H_STARRATING",
        None,
    ],
    "drg_cd": ["039"] * 4 + ["39", " 101 ", "101", "202", "303", "", None],
    "release_year": ["2021", "2023", "2024", "2024", " 2024", "2024.0", "soon"],
    "vintage": VINTAGES,
    "start_date": DATES,
    "end_date": DATES,
}
COUNT_COLUMNS = ("rating", "denominator", "returned", "surveys", "dschrgs")
NUMBER_COLUMNS = ("score", "estimate", "percent", "value", "chrg", "amt")
ROW_COUNTS = {"hospital_general_info": 160, "footnote_crosswalk": 40}


def _get_value_pool(column):
    if column in VALUE_POOLS:
        return VALUE_POOLS[column]
    if column.endswith("footnote"):
        return FOOTNOTE_CODES
    if column.endswith(COUNT_COLUMNS):
        return COUNTS * 4 + INVALID_NUMBERS
    return (
        NUMBERS * 4 + INVALID_NUMBERS + ["4096"]
        if column.endswith(NUMBER_COLUMNS)
        else TEXT_VALUES
    )


def generate_raw_tables(seed=7):
    rng = random.Random(seed)
    tables = {}
    for name, table in RAW_TABLES.items():
        pools = {column: _get_value_pool(column) for column in table.schema.names}
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(ROW_COUNTS.get(name, 600))
        ]
        tables[name] = rows + rows[:10] * 3
    # Add a vintage that exists in only one measure source, and a roster vintage with only null keys.
    tables["infections"] += [
        {**row, "vintage": "2024-08-01"} for row in tables["infections"][:20]
    ]
    tables["hospital_general_info"].append({"vintage": "2024-06-30"})
    return tables
