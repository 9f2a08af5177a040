"""Synthetic tables that exercise the edge cases of every rule.

Values have low cardinality, so keys collide and timestamps tie. A third of the rows share one key,
any column may be null, rows are duplicated, and strings are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import calendar_rows

PILLARS = [
    "VET",
    "VET",
    "VET",
    "D2C",
    "DOUYIN",
    "OMNI_A",
    "omni_a",
    "VET ",
    "",
    "店/1",
    "KA_9",
]
CUSTOMERS = [
    "VET_EVET",
    "VET_EVET",
    "C1",
    "C1",
    "c1",
    "C2",
    "VET_EVET 100%",
    "",
    "É😀",
    "é😀",
]
CATEGORIES = ["G1", "G1", "G1", "G2", ""]
NOTES = ["2kg", "2kg", "2kg", "", ' a,"b"\\\r\nc\n ', "\\N"]
TYPES = ["sellable", "fg", "fg", "ancp", "sample", "FG"]
SNAPSHOTS = [
    "2023P12",
    "2023P13",
    "2024P01",
    "2024P08",
    "2024P09",
    "2024P09",
    "2024P09",
]
TARGETS = [*SNAPSHOTS, "2024P10", "2024P10", "2024P11", "2024P12", "2024P13", "2025P01"]
MALFORMED_PERIODS = ["2024P9", "2024P14", "2023P00", "2023P13\n", "2024P", "0024P10"]
USERS = ["u1", "u1", "u2", "U1", "VET"]
STATUSES = [
    "running",
    "running",
    "completed",
    "failed",
    "failed",
    "failed: x",
    "Running",
    "",
]
ACTIONS = [
    "SA Upload",
    "MKT Upload",
    "PDMR Generate",
    "submit",
    "run end",
    "run end",
    "Submit",
]
FILES = ["a.xlsx", "B.xlsx", "", "Ａ.csv", "😀.csv"]

# Near a year end, a period end, a missing date and a DST gap, and outside the fiscal calendar.
BASE_TIMESTAMPS = [
    datetime(2000, 1, 1),
    datetime(2023, 12, 30, 23, 30),
    datetime(2024, 2, 29, 9),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 9, 7, 23, 30),
    datetime(2024, 9, 23, 23, 30),
    datetime(2024, 9, 23, 23, 30),
]
OFFSETS = [
    0,
    0,
    0.5,
    59,
    60,
    60.000001,
    121,
    1800,
    1800,
    1801,
    3600,
    3601.5,
    5402,
    9000,
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def sample_period(labels):
        return sample(MALFORMED_PERIODS if rng.random() < 0.08 else labels)

    def sample_timestamp():
        base = sample(BASE_TIMESTAMPS)
        return base and base + timedelta(seconds=rng.choice(OFFSETS))

    def make_period_columns(target):
        label = target if rng.random() < 0.9 else sample_period(TARGETS)
        return {"fiscal_year": label and int(label[:4]), "period": label and label[4:]}

    def generate_rows(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 6)

    def make_target_line():
        snapshot = sample_period(SNAPSHOTS)
        target = snapshot if rng.random() < 0.3 else sample_period(TARGETS)
        return make_period_columns(target) | {
            "pillar": sample(PILLARS),
            "customer": sample(CUSTOMERS),
            "category_code": sample(CATEGORIES),
            "bag_size": sample(NOTES),
            "species": sample(["cat", "猫"]),
            "gsv": sample([0, -30, 100, 100, 100.01, 101.5, 99.99, 103, 250, 10007.77]),
            "product_type": sample(TYPES),
            "volume": sample([0.0, 2.5, 9.0]),
            "target_period": target,
            "insert_time": sample_timestamp(),
            "snapshot_period": snapshot,
        }

    def make_price():
        key = {"customer": sample(CUSTOMERS), "category_code": sample(CATEGORIES)}
        return (
            key
            | make_period_columns(sample_period(TARGETS))
            | {"price": sample([0, -2, 3, 3, 3, 4.25, 7])}
        )

    def make_share():
        return {
            "customer": sample(["VET_EVET", "VET_EVET", "C1"]),
            "share_period": sample(
                ["P10Y24", "P11Y24", "P12Y24", "P01Y25", "P09Y24", "P10Y"]
            ),
            "snapshot_period": sample_period(SNAPSHOTS),
            "share": sample([0, 0.25, 0.3333, 1, 1.5, -0.1]),
        }

    def make_mapping():
        return {
            "account": sample([*PILLARS[:-1], "IDLE_1", "IDLE_2"]),
            "tab_name": sample(
                ["Summary", "Key lines", "C1", "c1", "a/b: [c]\x01", "x" * 40]
            ),
            "manager_uid": sample([*USERS, *(f"m{i}" for i in range(30))]),
            "mapping_type": sample([0, 1, 1, 1, 2, 3, 4]),
            "sort_index": sample([-(2**31), -1, 0, 1, 1, 5000, 2**31 - 1]),
        }

    def make_run():
        return {
            "pillar": sample(PILLARS[:6] + PILLARS[-1:]),
            "uid": sample(USERS),
            "status": sample(STATUSES),
            "status_code": sample(["200", "500", "504", ""]),
            "snapshot_period": sample_period(SNAPSHOTS),
            "inserted_at": sample_timestamp(),
        }

    def make_action():
        return {
            "account": sample(PILLARS),
            "action": sample(ACTIONS),
            "module": sample(["pdmr", "Pdmr", "PDMR", " pdmr", "pricing"]),
            "created_at": sample_timestamp(),
            "uid": sample(USERS),
            "run_status": sample(
                ["completed", "completed", "failed", "failed: x", None]
            ),
            "status_code": sample(["200", "500", None]),
        }

    def make_generated_file():
        row = {
            "pillar": sample(PILLARS),
            "file_name": sample(FILES),
            "inserted_at": sample_timestamp(),
        }
        return row | make_period_columns(sample_period(SNAPSHOTS))

    def make_registry_entry():
        kind = sample(["GSV Forecast table", "gsv forecast table", "price list"])
        return {
            "file_name": sample(FILES),
            "kind": kind,
            "inserted_at": sample_timestamp(),
        }

    invalid_periods = {
        date(2024, 9, 7): None,
        date(2023, 6, 1): 0,
        date(2023, 6, 2): 100,
    }
    return {
        "target_landing": generate_rows(1500, make_target_line),
        "target_integrated": generate_rows(500, make_target_line),
        "product_price": generate_rows(250, make_price),
        "customer_share": generate_rows(40, make_share),
        "fiscal_calendar": [
            day | {"period_no": invalid_periods.get(day["cal_date"], day["period_no"])}
            for day in calendar_rows()
            if day["cal_date"] != date(2024, 2, 29)
        ],
        "account_mapping": generate_rows(70, make_mapping),
        "submission": [
            {
                "pillar": pillar,
                "is_submit": sample([0, 1, 1, 2]),
                "snapshot_period": snapshot,
            }
            for pillar in sorted(set(PILLARS))
            for snapshot in sorted({*SNAPSHOTS, "2024P9", ""})
            if rng.random() < 0.6
        ],
        "run_log": generate_rows(300, make_run),
        "action_log": generate_rows(1200, make_action),
        "generated_file": generate_rows(150, make_generated_file),
        "file_registry": generate_rows(60, make_registry_entry),
        "input_control": [
            *generate_rows(
                12,
                lambda: {
                    "open_period": sample_period(SNAPSHOTS),
                    "inserted_at": sample_timestamp(),
                },
            ),
            {"open_period": "2024P09", "inserted_at": datetime(2024, 9, 24, 2)},
        ],
    }
