"""Generate small landed tables of edge-case rows. All content, including the corrupted text, is synthetic.

IDs have low cardinality, so keys repeat and foreign keys often match. Each ID column has a hot key that is drawn
a third of the time, and every column is occasionally null, empty or malformed.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from lotline.feeds import BATCHES, FEEDS
from tests.support import add_lines, landing_timestamp

_CSV_EDGE_CASES = [
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "null",
]
EDGE_CASE_TEXTS = [" ", " x ", *_CSV_EDGE_CASES, "É研😀", "\uffee"]

_EDGE_CASE_DATES = [
    "2025-02-30",
    "31.01.2025",
    "2026-1-5",
    " 2026-10-05 ",
    "2026",
    "0000-01-01",
    "2026-10-05\n",
]
_EDGE_CASES_BY_TYPE = {
    "string": [None, "", *EDGE_CASE_TEXTS],
    "date": [None, "", " ", *_EDGE_CASE_DATES],
    "int": [
        None,
        "",
        "0",
        "-3",
        "+7",
        " 12 ",
        "007",
        "1,200",
        "1.5",
        "2147483647",
        "2147483648",
        "١٢",
        "\t5",
    ],
    "boolean": [None, "", "TRUE", " false ", "yes", "1", "t"],
}
_BOUNDARY_DATES = [
    "2022-12-31",
    "2023-01-01",
    "2024-02-29",
    "2026-12-31",
    "2027-01-01",
    "1969-12-30",
]
_KEY_CARDINALITIES = {
    "site_id": 12,
    "product_id": 6,
    "dc_id": 5,
    "batch_id": 25,
    "shipment_id": 900,
    "event_id": 700,
}
_CATEGORICAL_VALUES = {
    "qc_status": ["Released", "Released", "Quarantined", "Rejected"],
    "severity": ["Mild", "Moderate", "Severe", "SAE"],
    "therapeutic_area": ["Nephrology", "Nephrology", "Virology"],
    "region": ["Boreal", "Boreal", "Austral"],
    "country": ["Velmarra", " VELMARRA", "Tiravelle"],
    "site_name": ["North Clinic", "north  clinic ", "Hôpital Sud", "East Ward"],
}
_ROW_COUNTS = {"shipments": 900, "adverse_events": 700, "inventory_snapshots": 900}
_LANDING_DAYS = [-1200, -800, -400, -92, 100, 273, 303.99, 304, 330, 366.01]

_DOCUMENTS = [
    None,
    "",
    " ",
    "<html>busy</html>",
    '{"error": {"code": 429}}',
    '{"studies": {"studyId": "R1"}}',
    '{"studies": []}',
    '[{"studies": [{"studyId": "R1"}]}]',
    '{"studies": [{"studyId": "R1"}, {"studyId": "R',
    '{"studies": [{"studyId": "R1"}]} and more',
    '{"studies": [{"studyId": "R1"}]}, 5]',
    '{"studies":\r\n[7, null, "R1", [], {"studyId": 12}, {"studyId": ""},\t{"studyId": "R99"}]}',
]
_LEGACY_LINES = [
    None,
    "",
    "B1,P1,2020-01-01,2022-01-01,5,Released,2020-01-09",
    '"B2","P,2"," 2020-01-01 ","","+5","Lot ""B"" only",',
    ",,,,,,",
    "B3,P1,2020-01-01,2022-01-01,5,Released",
    "B4,P1,2020-01-01,2022-01-01,5,Released,,",
    'B5,P"1,2020-01-01,2022-01-01,5,Released,',
    'B6,"P1"x,2020-01-01,2022-01-01,5,Released,',
    'B7,"P1,2020-01-01,2022-01-01,5,Released,',
    'B8,"P\n1",2020-01-01,2022-01-01,5,Released,',
    "B9,P1,2020-02-30,2022-01-01,5,Released,",
    "B10,P1, ,2022-01-01,5,Released,",
    "B11,P1,2020-01-01,2022-01-01,99999999999,Released,",
    f"{'😀' * 20},P1,,,,,",
    f"{'x' * 21},P1,,,,,",
    'B12,"' + 'ab""' * 20_000 + '",,,,,',
]


def write_messy_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        feed.name: [
            {
                column: _random_value(rng, column, data_type)
                for column, data_type in feed.columns.items()
            }
            for _ in range(_ROW_COUNTS.get(feed.name, 90))
        ]
        for feed in FEEDS
    }
    tables["erp_batch_master"] = [
        _random_erp_row(rng, row) for row in tables[BATCHES.name][:60]
    ]
    tables["erp_legacy_lines"] = [{"line_text": text} for text in _LEGACY_LINES * 4]
    tables["clinical_registry"] = [
        {"doc": doc}
        for doc in [*_DOCUMENTS, *(_random_response(rng) for _ in range(25))]
    ]
    for table, rows in tables.items():
        landed_rows = _add_landing_metadata(rng, rows)
        add_lines(folder, table, landed_rows[::2])
        add_lines(folder, table, landed_rows[1::2])


def _random_value(rng: random.Random, column: str, data_type: str) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(
            [
                None,
                rng.choice(_EDGE_CASES_BY_TYPE[data_type]),
                rng.choice(_EDGE_CASES_BY_TYPE[data_type]),
            ]
        )
    if column in _KEY_CARDINALITIES:
        return f"{column[0].upper()}{0 if rng.random() < 1 / 3 else rng.randrange(_KEY_CARDINALITIES[column])}"
    if data_type == "date":
        typical_date = date(rng.choice([2025, 2026, 2026]), 9, 20) + timedelta(
            days=rng.randrange(50)
        )
        return (
            rng.choice(_BOUNDARY_DATES)
            if rng.random() < 0.05
            else typical_date.isoformat()
        )
    if data_type == "int":
        return str(rng.choice([0, 5, 90, 100, 900, 1000, 1000]))
    if data_type == "boolean":
        return rng.choice(["True", "False", "False"])
    return rng.choice(_CATEGORICAL_VALUES.get(column, ["one", "one", "two"]))


def _random_erp_row(rng: random.Random, batch_row: dict) -> dict:
    def parse_date(column: str) -> date | None:
        text = batch_row[column]
        return (
            date.fromisoformat(text)
            if text not in _EDGE_CASES_BY_TYPE["date"]
            else None
        )

    dates = {
        column: parse_date(column)
        for column, data_type in BATCHES.columns.items()
        if data_type == "date"
    }
    return {**batch_row, **dates, "batch_size_units": rng.choice([None, 1000, 1000])}


def _random_response(rng: random.Random) -> str:
    def random_location():
        facility = rng.choice(
            [
                *_CATEGORICAL_VALUES["site_name"],
                "Nort Clinic",
                "Hopital Sud",
                "Eats Ward",
                " ",
                None,
                5,
            ]
        )
        return rng.choice(
            [
                {
                    "facility": facility,
                    "country": rng.choice(_CATEGORICAL_VALUES["country"]),
                }
            ]
            * 6
            + ["here", None]
        )

    def random_study() -> dict:
        locations = [random_location() for _ in range(rng.randrange(5))]
        fields = {
            "studyId": f"R{rng.randrange(30)}",
            "title": rng.choice([*EDGE_CASE_TEXTS, "", 3, {"short": "x"}]),
            "status": rng.choice(["ENROLLING", "RUNNING", True]),
            "lastUpdate": rng.choice(
                ["2026-01-01", "2026-03-01", "2026-02-30", "pending", 20260401]
            ),
            "enrollment": rng.choice([12, -4, "12", 12.0, 2**31, 10**30]),
            "locations": rng.choice([locations] * 5 + ["none", {"facility": "x"}]),
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.1}

    return json.dumps(
        {"studies": [random_study() for _ in range(4)], "nextPageToken": "next"}
    )


def _add_landing_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign each row a landing timestamp, source file and line number, and duplicate a few to simulate redelivery."""
    line_counts, landed_rows = {}, []
    for row in rows:
        file_key = landing_timestamp(rng.choice(_LANDING_DAYS)), rng.choice(
            ["a.csv", "a.csv", "B.csv", "a.csv.bak"]
        )
        line_counts[file_key] = line_counts.get(file_key, 0) + 1
        landed_rows.append(
            {
                **row,
                "landed_ts": file_key[0],
                "source_file": file_key[1],
                "line_no": line_counts[file_key],
            }
        )
    landed_rows += rng.sample(landed_rows, len(landed_rows) // 10)
    rng.shuffle(landed_rows)
    return landed_rows
