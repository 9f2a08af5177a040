"""Test row builders with sensible defaults, so each test specifies only the relevant fields."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from planwright.sources.schemas import INPUT_TABLES, Table

NOON = datetime(2024, 9, 20, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,4)": pa.decimal128(5, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(25,6)": pa.decimal128(25, 6),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, in the 2024P09 snapshot cycle."""
    return NOON + timedelta(seconds=seconds)


def target_line(target_period: str | None = "2024P10", **values) -> dict:
    return {
        "pillar": "KA_1",
        "customer": "C1",
        "category_code": "G1",
        "bag_size": "2kg",
        "species": "cat",
        "gsv": 200,
        "product_type": "fg",
        "volume": 9.0,
        "fiscal_year": target_period and int(target_period[:4]),
        "period": target_period and target_period[4:],
        "target_period": target_period,
        "insert_time": NOON,
        "snapshot_period": "2024P09",
    } | values


def closing_line(period: str, gsv, **values) -> dict:
    """Build a target line that holds a period's closing value."""
    return target_line(period, snapshot_period=period, gsv=gsv, **values)


def price_row(amount, label: str = "2024P10", **values) -> dict:
    key = {"customer": "C1", "category_code": "G1", "fiscal_year": int(label[:4])}
    return key | {"period": label[4:], "price": amount} | values


def share_row(fraction, **values) -> dict:
    key = {
        "customer": "VET_EVET",
        "share_period": "P10Y24",
        "snapshot_period": "2024P09",
    }
    return key | {"share": fraction} | values


def mapping_row(account: str | None, manager_uid: str | None = "u1", **values) -> dict:
    defaults = {"tab_name": "Summary", "mapping_type": 1, "sort_index": 1}
    return {"account": account, "manager_uid": manager_uid} | defaults | values


def flag(pillar: str, is_submit: int | None, snapshot_period: str = "2024P09") -> dict:
    return {
        "pillar": pillar,
        "is_submit": is_submit,
        "snapshot_period": snapshot_period,
    }


def run(
    status: str | None = "running", inserted_at: datetime | None = NOON, **values
) -> dict:
    defaults = {"pillar": "KA_1", "uid": "u1", "snapshot_period": "2024P09"}
    return defaults | {"status": status, "inserted_at": inserted_at} | values


def action_row(
    action_type: str | None, created_at: datetime | None = NOON, **values
) -> dict:
    defaults = {"account": "KA_1", "uid": "u1", "module": "pdmr"}
    return defaults | {"action": action_type, "created_at": created_at} | values


def input_control_row(
    open_period: str | None, inserted_at: datetime | None = NOON
) -> dict:
    return {"open_period": open_period, "inserted_at": inserted_at}


def calendar_rows() -> list[dict]:
    """Build the calendar for fiscal years 2023 and 2024, with 28-day periods."""
    return [
        {
            "cal_date": date(2023, 1, 1) + timedelta(days=day),
            "fiscal_year": 2023 + day // 364,
            "period_no": day % 364 // 28 + 1,
        }
        for day in range(728)
    ]


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {
        name: build_column(name, data_type) for name, data_type in table.columns.items()
    }
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    rows = {"fiscal_calendar": calendar_rows()} | rows
    for table in INPUT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
