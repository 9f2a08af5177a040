"""Tests for CSV upload ingestion and for sheet and workbook exports."""

import csv
from collections import Counter
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from planwright.plans import ingest, sheets
from planwright.plans.ingest import HEADER, QUARANTINE, ingest_uploads
from planwright.plans.workbook import generate_workbooks
from planwright.rules import STANDARD_VIEWS
from planwright.session import session_settings
from planwright.sources.csv_files import csv_writer
from planwright.sources.location import Location
from planwright.sources.schemas import FILE_REGISTRY, GENERATED_FILE, TARGET_LANDING
from planwright.sources.scratch import materialize_by
from planwright.sources.spreadsheets import NAMESPACE
from planwright.sources.warehouse import Warehouse, read_table
from tests.builders import NOON, target_line, mapping_row, read_rows
from tests.compare import assert_rows, collect_sorted_rows
from tests.stops import SimulatedKill, restart_until_done, stopping_below

VALID_CSV_LINE = (
    "KA_1,C1,G1,2kg,cat,200.00,fg,9.0,2024,P10,2024P10,2024-09-20 12:00:00,2024P09"
)


@pytest.fixture
def uploads(tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    return upload_dir


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_registered_paths(warehouse, table=GENERATED_FILE) -> list[Path]:
    return sorted(
        to_local_path(row.file_name) for row in warehouse.read(table).collect()
    )


def test_csv_round_trip_preserves_all_values(
    spark, awkward_dir, warehouse_of, tmp_path
):
    landing_df = read_table(spark, awkward_dir, TARGET_LANDING)
    csv_writer(landing_df.repartition(3)).save(str(tmp_path / "csv"))
    ingested_df = ingest_uploads(warehouse_of(), str(tmp_path / "csv"))
    assert collect_sorted_rows(
        ingested_df.drop("reject_reason")
    ) == collect_sorted_rows(landing_df)


def test_invalid_rows_and_files_are_quarantined(warehouse_of, uploads):
    # Each rejected line has one deliberate defect.
    lines_by_reason = {
        None: VALID_CSV_LINE,
        "missing_key": VALID_CSV_LINE.replace("C1", '""'),
        "bad_period": VALID_CSV_LINE.replace("2024P09", "2024P9"),
        "period_mismatch": VALID_CSV_LINE.replace(",P10,", ",,"),
        "missing_gsv": VALID_CSV_LINE.replace("200.00", ""),
        "unreadable": VALID_CSV_LINE.replace("200.00", "lots"),
    }
    file_name = "plan [1] + 100% 店.csv"
    (uploads / file_name).write_text(
        "\n".join([HEADER, *lines_by_reason.values(), "too,short"])
    )
    (uploads / "windows.CSV").write_text(
        f"{HEADER}\r\n{VALID_CSV_LINE}\r\n", encoding="utf-8-sig"
    )
    swapped_header = HEADER.replace("pillar,customer", "customer,pillar")
    (uploads / "swapped.csv").write_text(f"{swapped_header}\n{VALID_CSV_LINE}")
    (uploads / "headless.csv").write_text(f"{VALID_CSV_LINE}\n{HEADER}\n")
    warehouse = warehouse_of()
    ingest_uploads(warehouse, str(uploads))

    assert_rows(warehouse.read(TARGET_LANDING), [tuple(target_line().values())] * 2)
    quarantined_rows = warehouse.read(QUARANTINE).collect()
    reject_counts = Counter(
        (to_local_path(row.file_name).name, row.reject_reason)
        for row in quarantined_rows
    )
    assert reject_counts == Counter(
        [
            (file_name, reason)
            for reason in [*filter(None, lines_by_reason), "unreadable"]
        ]
        + [("swapped.csv", "wrong_header"), ("headless.csv", "wrong_header")]
    )
    assert "too,short" in [row.raw_text for row in quarantined_rows]
    assert get_registered_paths(warehouse, FILE_REGISTRY) == [
        uploads / file_name,
        uploads / "windows.CSV",
    ]


def test_each_upload_is_read_once_regardless_of_line_endings(
    warehouse_of, uploads, monkeypatch
):
    multiline_record = VALID_CSV_LINE.replace("2kg", '"two\r\nlines"')
    quoted_lines = [
        '"' + text.replace(",", '","') + '"' for text in (HEADER, VALID_CSV_LINE)
    ]
    contents = {
        "plain": [HEADER, multiline_record, "", VALID_CSV_LINE],
        "quoted": [*quoted_lines, ""],
        "empty": [],
    }
    for name, lines in contents.items():
        (uploads / f"{name}.csv").write_bytes("\r\n".join(lines).encode())

    def materialize_and_truncate_uploads(df, column):
        df = materialize_by(df, column)
        for upload in uploads.iterdir():
            upload.write_text("")
        return df

    monkeypatch.setattr(ingest, "materialize_by", materialize_and_truncate_uploads)
    ingested_df = ingest_uploads(warehouse_of(), str(uploads)).filter(
        "reject_reason IS DISTINCT FROM 'wrong_header'"
    )
    expected = [(size, "2024P09", None) for size in ("two\r\nlines", "2kg", "2kg")]
    assert_rows(
        ingested_df.select("bag_size", "snapshot_period", "reject_reason"), expected
    )


@pytest.mark.parametrize(
    "tasks", [1, 100], ids=["files share a task", "a task for each file"]
)
def test_header_and_line_ending_are_detected_from_first_line_of_each_file(
    spark, warehouse_of, uploads, tasks
):
    # These files are malformed on purpose.
    missing_key_line = VALID_CSV_LINE.replace("C1", "")
    missing_snapshot_line = VALID_CSV_LINE.removesuffix("2024P09")
    contents = {
        "unix": f"{HEADER}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\r\n{missing_key_line}\r\n{HEADER}\r\n",
        "windows": f"{HEADER}\r\n{VALID_CSV_LINE}\r\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\r\r\n{missing_snapshot_line}\r\n\r\n",
        "only_header": HEADER,
        "below_good": f"{VALID_CSV_LINE}\n{HEADER}\n{VALID_CSV_LINE}\n{missing_key_line}\n",
        "below_crlf": f"{VALID_CSV_LINE}\r\n{HEADER}\r\n{VALID_CSV_LINE}\r\n",
        "below_bad": f"too,short\n{HEADER}\n{VALID_CSV_LINE}\n",
        "blank": "\n",
    }
    for name, text in contents.items():
        (uploads / f"{name}.csv").write_bytes(text.encode())
    warehouse = warehouse_of()
    with session_settings(spark, {"spark.sql.files.minPartitionNum": str(tasks)}):
        ingest_uploads(warehouse, str(uploads))

    assert_rows(warehouse.read(TARGET_LANDING), [tuple(target_line().values())] * 4)
    assert Counter(
        (to_local_path(row.file_name).stem, row.reject_reason, row.snapshot_period)
        for row in warehouse.read(QUARANTINE).collect()
    ) == Counter(
        [
            ("unix", "bad_period", "2024P09\r"),
            ("unix", "missing_key", "2024P09\r"),
            ("unix", "unreadable", "snapshot_period\r"),
            ("windows", "bad_period", "2024P09\r"),
            ("windows", "bad_period", None),
            *((name, "wrong_header", None) for name in [*contents][3:]),
        ]
    )
    assert [
        path.stem for path in get_registered_paths(warehouse, FILE_REGISTRY)
    ] == sorted([*contents][:3])


def test_empty_batch_loads_no_records(warehouse_of, uploads):
    (uploads / "blank.csv").write_text("\n")
    ingested_df = ingest_uploads(warehouse_of(), str(uploads))
    assert_rows(ingested_df.select("pillar", "reject_reason"), [(None, "wrong_header")])


def test_files_are_ingested_exactly_once_across_restarts_and_reruns(
    warehouse_of, uploads
):
    warehouse = warehouse_of()
    (uploads / "first.csv").write_text(f"{HEADER}\n{VALID_CSV_LINE}\ntoo,short\n")
    with stopping_below(warehouse.root.path):
        restart_until_done(lambda: ingest_uploads(warehouse, str(uploads)))
    (uploads / "second.csv").write_text(f"{HEADER}\n{VALID_CSV_LINE}\n")
    ingested_df = ingest_uploads(warehouse, f"file://{uploads}/")
    assert_rows(
        ingested_df.groupBy("reject_reason").count(), [(None, 2), ("unreadable", 1)]
    )
    assert len(get_registered_paths(warehouse, FILE_REGISTRY)) == 2


def test_distinct_pillar_values_export_to_separate_directories(warehouse_of):
    pillars = ["VET", "vet", "VET ", "", "../a/b", "店" * 200]
    warehouse = warehouse_of(
        target_integrated=[target_line(pillar=name) for name in [*pillars, None]]
    )
    sheets.export_plan_sheets(warehouse, "2024P09", NOON)

    entries = warehouse.read(GENERATED_FILE).collect()
    assert len(
        {str(to_local_path(entry.file_name).parent).lower() for entry in entries}
    ) == len(pillars)
    for entry in entries:
        with to_local_path(entry.file_name).open(encoding="utf-8", newline="") as file:
            (row,) = csv.DictReader(file)
        assert (row["pillar"], Decimal(row["p10"]), row["p11"]) == (
            entry.pillar,
            200,
            "",
        )
        assert (entry.fiscal_year, entry.period) == (2024, "P09")


def test_large_pillar_is_split_into_multiple_sheets_in_one_directory(
    warehouse_of, monkeypatch
):
    monkeypatch.setattr(sheets, "ROWS_PER_FILE", 10)
    warehouse = warehouse_of(
        target_integrated=[target_line(customer=f"C{n}") for n in range(60)]
    )
    assert sheets.export_plan_sheets(warehouse, "2024P09").count() == 60
    files = get_registered_paths(warehouse)
    assert len(files) > 2 and len({file.parent for file in files}) == 1


@pytest.mark.parametrize("export", [sheets.export_plan_sheets, generate_workbooks])
def test_export_is_atomic_and_idempotent(warehouse_of, monkeypatch, export):
    warehouse = warehouse_of(
        target_integrated=[target_line(), target_line(pillar="KA_2")]
    )

    def list_published_files():
        return sorted(Path(warehouse.root.path).glob("*/2024P09/edition-*/*/part-*"))

    def simulate_kill(*args):
        raise SimulatedKill

    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(Location, "publish_as", simulate_kill)
        export(warehouse, "2024P09")
    assert list_published_files() == []

    with stopping_below(warehouse.root.path):
        restart_until_done(lambda: export(warehouse, "2024P09"))
    export(warehouse, "2024P09")
    assert (
        get_registered_paths(warehouse) == list_published_files()
        and len(list_published_files()) == 2
    )


def read_workbook(path: Path) -> dict[str, list[list[str | None]]]:
    ns_prefix = f"{{{NAMESPACE}}}"
    return {
        sheet.get(f"{ns_prefix}Name"): [
            [cell.findtext(f"{ns_prefix}Data") for cell in row]
            for row in sheet.iter(f"{ns_prefix}Row")
        ]
        for sheet in ElementTree.parse(path).getroot()
    }


def test_workbook_has_the_mapped_tabs_in_display_order(warehouse_of):
    tab_order = {
        "By category": 3,
        "C1": 2,
        "Summary": 1,
        "a/b: [no plan]\x01" + "x" * 40: 4,
    }
    warehouse = warehouse_of(
        account_mapping=[
            mapping_row("KA_1", tab_name=tab, sort_index=n)
            for tab, n in tab_order.items()
        ]
        * 2,
        target_integrated=[
            target_line(gsv=5),
            target_line(customer="<C2> & co", category_code="G2", gsv=7),
        ],
        file_registry=[
            {"file_name": "f.xlsx", "kind": "GSV Forecast table", "inserted_at": NOON}
        ],
    )
    manifest_df = generate_workbooks(warehouse, "2024P09")
    expected = [(1, 1, 12), (2, 1, 5), (3, 2, 12), (4, 0, None), (5, 1, 7)]
    assert_rows(manifest_df.select("tab_no", "row_count", "gsv"), expected)

    workbook = read_workbook(*get_registered_paths(warehouse))
    empty_tab = "4 a_b_ _no plan__" + "x" * 14
    mapped_tabs = ["1 Summary", "2 C1", "3 By category", empty_tab]
    assert list(workbook) == ["0 Cover", *mapped_tabs, "5 Other customers"]
    assert ["Forecast file", "f.xlsx"] in workbook["0 Cover"]
    _, header, row = workbook["5 Other customers"]
    non_empty_cells = {
        name: value for name, value in zip(header, row, strict=True) if value
    }
    assert non_empty_cells == {
        "customer": "<C2> & co",
        "category_code": "G2",
        "fiscal_year": "2024",
        "p10": "7.000000",
        "total": "7.000000",
    }


def test_splitting_workbooks_into_volumes_preserves_pillar_totals(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir, tmp_path)
    manifest_rows = generate_workbooks(
        warehouse, "2024P09", rows_per_volume=10
    ).collect()
    assert max(tab.volume for tab in manifest_rows) > 2

    expected_totals = Counter()
    exported_totals = Counter()
    for row in read_rows(awkward_dir, "target_integrated"):
        if row["snapshot_period"] == "2024P09" and row["pillar"] is not None:
            expected_totals[row["pillar"]] += row["gsv"] or 0
    for pillar, file_name in {(tab.pillar, tab.file_name) for tab in manifest_rows}:
        for (_, title), _, *rows in list(
            read_workbook(to_local_path(file_name)).values()
        )[1:]:
            if title not in STANDARD_VIEWS:
                exported_totals[pillar] += sum(Decimal(row[-1] or 0) for row in rows)
    assert exported_totals == expected_totals


def test_large_tab_is_split_across_volumes_in_sort_order(warehouse_of):
    rows = [
        target_line(customer=f"C{n // 2}", category_code=f"G{n % 2}") for n in range(12)
    ]
    manifest_df = generate_workbooks(
        warehouse_of(target_integrated=rows), "2024P09", rows_per_volume=4
    )
    workbooks = (
        read_workbook(to_local_path(tab.file_name))
        for tab in manifest_df.orderBy("volume").collect()
    )
    customers = [
        "".join(row[0] for row in list(workbook.values())[1][2:])
        for workbook in workbooks
    ]
    assert customers == ["C0C0C1C1", "C2C2C3C3", "C4C4C5C5"]
