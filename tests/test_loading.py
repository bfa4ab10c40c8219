"""Tests for delimited line parsing and the output of the loading jobs."""

import csv
import hashlib
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from tablewarden.frames import create_local_dataframe
from tablewarden.plans.loading import files, installation, receiving
from tablewarden.plans.loading.batch import ParsedBatch
from tablewarden.plans.loading.company import set_up_company
from tablewarden.plans.loading.hostel_files import booking_files_import
from tablewarden.schema.company import EMPLOYEES
from tablewarden.schema.hostel import BOOKINGS, GUESTS, STAFF
from tablewarden.schema.model import Field, Table
from tablewarden.sources.delimited import parse_lines
from tablewarden.sources.store import TableStore
from tablewarden.sources.text_files import read_lines
from tablewarden.streaming.jobs import stream_booking_files_load
from tests.support.compare import assert_rows_equal, to_multiset
from tests.support.serial import split_line
from tests.support.tables import make_import_lines, read_table

# The malformed lines and the passwords in this module are fake test data.
NOTES = Table(
    "notes",
    (
        Field("id", "tinyint", required=True),
        Field("note", "string"),
        Field("at", "timestamp_ntz"),
    ),
    key=("id",),
)
BOOKING_LINE_FRAGMENT = "0;2;10.50;0;0;2026-06-01 12:00:00;Bed;"
SMALL_DELIVERY = {
    "countries": ["1;Norvia"],
    "guests": ["1;;Ann;Lee;;;;;;;"],
    "staff": ["1;ann;sesame;;;;2026-06-01 12:00:00;;", "2;bo;opensesame;cut"],
    "bookings": ["1;1;;;1", "01;1;;;9", "2;9;;;9"],
    "booking_lines": [
        f"1;1;{BOOKING_LINE_FRAGMENT}",
        f"2;7;{BOOKING_LINE_FRAGMENT}",
        "3;cut",
    ],
}


def parse_notes(spark, lines):
    return parse_lines(
        create_local_dataframe(spark, [(text,) for text in lines], "line_text string"),
        NOTES,
    )


def test_well_formed_lines_are_parsed_losslessly(spark):
    expected_by_line = {
        "0;;2024-02-29 23:59:59\r": (0, None, datetime(2024, 2, 29, 23, 59, 59)),
        '"1";"say ""hi""; ok";': (1, 'say "hi"; ok', None),
        '-007;"";': (-7, "", None),
        '2;"\\N";\\N': (2, None, None),
        "3; C:\\new ;": (3, " C:\\new ", None),
        '4;"' + '""x' * 200_000 + '";': (4, '"x' * 200_000, None),
    }
    parsed_df = parse_notes(spark, expected_by_line).select(*NOTES.columns, "reason")
    assert_rows_equal(parsed_df, [(*row, None) for row in expected_by_line.values()])


def test_malformed_lines_report_their_first_error(spark):
    error_by_line = {
        None: ("unreadable", None),
        '1;a"b;': ("unreadable", None),
        '1;"a\nb";': ("unreadable", None),
        "1;a;\r\r": ("unreadable", None),
        "": ("field_count", None),
        "x;a;;": ("field_count", None),
        "128;a;": ("bad_value", "id"),
        "+1;a;never": ("bad_value", "id"),
        ";a;2023-02-29 00:00:00": ("bad_value", "at"),
        ";a;": ("null_value", "id"),
    }
    parsed_df = parse_notes(spark, error_by_line).select(
        "line_text", "reason", "column_name"
    )
    assert_rows_equal(
        parsed_df, [(text, *error) for text, error in error_by_line.items()]
    )


def test_parse_lines_matches_reference_parser_on_all_short_lines(spark):
    pair_table = Table("pair", (Field("a", "string"), Field("b", "string")), key=())
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('";\\N\r', repeat=length)
    ]
    lines_df = create_local_dataframe(
        spark, [(text,) for text in lines], "line_text string"
    )

    for row in parse_lines(lines_df, pair_table).collect():
        fields = split_line(row.line_text)
        if fields is not None and len(fields) == 2:
            assert (row.reason, [row.a, row.b]) == (None, fields)
        else:
            assert row.reason == ("unreadable" if fields is None else "field_count")


def test_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    for name, size in (("a", 300), ("b", 9)):
        lines = [
            (name, line_no, f"{name}{line_no}\r" * (line_no % 3))
            for line_no in range(1, size)
        ]
        (tmp_path / name).write_bytes(
            "".join(f"{text}\n" for *_, text in lines).encode()
        )
        expected += lines

    lines_df = read_lines(spark, str(tmp_path))
    settings({"spark.sql.files.maxPartitionBytes": "900"})

    assert_rows_equal(
        lines_df.selectExpr("right(file_name, 1)", "line_no", "line_text"), expected
    )


def test_receive_delivery_ingests_latin_1_files(spark, tmp_path):
    (tmp_path / "countries").mkdir()
    (tmp_path / "countries" / "b.csv").write_bytes("head\n2;Südria\n".encode("latin-1"))
    (tmp_path / "countries" / "a.csv").write_bytes(b"head\n1;Norvia")

    lines_df = receiving.receive_delivery(spark, str(tmp_path), encoding="ISO-8859-1")

    expected = [(1, 1, "head"), (2, 2, "1;Norvia"), (3, 1, "head"), (4, 2, "2;Südria")]
    assert_rows_equal(lines_df.select("raw_id", "line_no", "line_text"), expected)


def test_import_writes_repaired_tables_and_reports_without_plaintext_secrets(
    spark, database, out
):
    booking_files_import(
        spark, database(import_lines=make_import_lines(**SMALL_DELIVERY)), out.root.path
    )

    assert_rows_equal(
        out.read(BOOKINGS), [(1, 1, None, None, 1), (2, None, None, None, None)]
    )
    assert out.read(STAFF).first().secret_value == hashlib.sha256(b"sesame").hexdigest()
    assert_rows_equal(out.read("dangling_lines"), [(2, 7, 0, True, False)])
    assert_rows_equal(
        out.read("rejected_lines").select(
            "file_name", "line_no", "reason", "line_text"
        ),
        [
            ("staff.csv", 3, "field_count", None),
            ("bookings.csv", 3, "repeated_key", None),
            ("booking_lines.csv", 4, "field_count", "3;cut"),
        ],
    )


def test_installation_resumes_only_for_the_same_delivery(
    spark, database, out, monkeypatch
):
    data_dir = database(import_lines=make_import_lines(**SMALL_DELIVERY))

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(installation, "booking_revenue", simulate_crash)
        installation.booking_files_to_revenue(spark, data_dir, out.root.path)
    completed_paths = [
        out.locate(name).path for name in ("guests", "bookings", "findings")
    ]

    report_df = installation.booking_files_to_revenue(spark, data_dir, out.root.path)

    assert_rows_equal(report_df.select("guest", "net"), [("Ann Lee", 21)])
    assert [
        out.locate(name).path for name in ("guests", "bookings", "findings")
    ] == completed_paths
    assert installation.booking_files_to_revenue(
        spark, database(), out.root.path
    ).isEmpty()


def test_load_quarantines_malformed_lines_and_honors_keep_existing(
    spark, database, out
):
    malformed_lines = ["", None, "a\nb", "header"]
    data_dir = database(
        import_lines=make_import_lines(
            booking_lines=[f"1;1;{BOOKING_LINE_FRAGMENT}"] * 2 + malformed_lines
        )
    )

    assert files.line_files_load(spark, data_dir, out.root.path).count() == 2
    assert_rows_equal(
        out.read("line_load_rejects").select("file_name", "line_no", "line_text"),
        [
            ("booking_lines.csv", line_no, text)
            for line_no, text in enumerate(malformed_lines, start=4)
        ],
    )
    assert (
        files.line_files_load(
            spark, database(), out.root.path, keep_existing=True
        ).count()
        == 2
    )
    assert files.line_files_load(spark, database(), out.root.path).count() == 0


def test_load_from_files_dir_maps_listed_columns_and_defaults_the_rest(
    spark, tmp_path, out
):
    inbox = tmp_path / "inbox"
    (inbox / "booking_lines").mkdir(parents=True)
    (inbox / "booking_lines" / "a.csv").write_bytes(
        b"head\nBed;9.50;4\nNot UTF-8 \xfc;1;5\n"
    )
    columns = ["service_text", "price", "line_id"]

    lines_df = files.line_files_load(
        spark, out.root.path, out.root.path, files_dir=str(inbox), columns=columns
    )

    assert_rows_equal(
        out.read("line_load_rejects").select("line_no", "reason"), [(3, "unreadable")]
    )
    assert_rows_equal(
        lines_df, [(4, None, 0, 0, 9.5, 0, 0, datetime(2000, 1, 1), "Bed", None)]
    )


def test_registry_import_rejects_overlong_text_and_reports_each_table(
    spark, database, out
):
    lines = make_import_lines(
        persons=[",Ann,Lee,,1\r"] * 7, addresses=["1,Hof,1,01234567890,Bern,BE\r"]
    )

    files.registry_files_import(spark, database(import_lines=lines), out.root.path)

    report_df = out.read("load_report").selectExpr(
        "table_name", "row_count", "size(preview)"
    )
    assert_rows_equal(report_df, [("persons", 7, 5), ("addresses", 0, None)])
    rejected_df = out.read("registry_rejects").select("file_name", "line_no", "reason")
    assert_rows_equal(rejected_df, [("addresses.csv", 2, "too_long")])


def test_csv_export_contains_returned_records_and_round_trips(spark, awkward_dir, out):
    records_df = files.guests_csv_export(spark, awkward_dir, out.root.path)

    content, rows = "", []
    for path in Path(out.locate("guests_csv").path).glob("part-*"):
        content += path.read_bytes().decode()
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file, delimiter=";")
        assert header == GUESTS.columns
        rows += body
    assert all(f"\n{text}\n" in content for _, text in to_multiset(records_df))
    assert {int(row[0]): row[4] for row in rows} == {
        guest["guest_id"]: "\\N" if guest["street"] is None else guest["street"]
        for guest in read_table(awkward_dir, "guests")
    }


def test_company_setup_rejects_invalid_rows_and_preserves_existing_tables(spark, out):
    employees = [
        (1, 1, "0800"),
        (1, None, None),
        (2, 9, None),
        (3, None, None),
        (4, 1, "800"),
    ]
    assignments = [(1, 1), (1, 1), (2, 1), (None, 1)]
    input_dfs = {
        "departments": create_local_dataframe(
            spark, [(1,), (1,), (None,)], "department_id int"
        ),
        "postcodes": create_local_dataframe(spark, [("0800",)], "postcode string"),
        "employees": create_local_dataframe(
            spark, employees, "employee_id int, department_id int, postcode string"
        ),
        "projects": create_local_dataframe(spark, [(1,)], "project_id int"),
        "assignments": create_local_dataframe(
            spark, assignments, "employee_id int, project_id int"
        ),
    }

    assert_rows_equal(
        set_up_company(input_dfs, out),
        [
            ("departments", 3, 1, 0, 1, 1),
            ("postcodes", 1, 0, 0, 0, 1),
            ("employees", 5, 0, 2, 1, 2),
            ("projects", 1, 0, 0, 0, 1),
            ("assignments", 4, 1, 1, 1, 1),
        ],
    )
    set_up_company({name: df.limit(0) for name, df in input_dfs.items()}, out)
    assert_rows_equal(out.read(EMPLOYEES).select("employee_id"), [(1,), (3,)])


def test_parsed_batch_contains_no_plaintext_secrets(spark, database):
    db = TableStore(spark, database(import_lines=make_import_lines(**SMALL_DELIVERY)))
    assert "sesame" in str(db.read("import_lines").collect())
    assert "sesame" not in str(ParsedBatch.delivered(db, STAFF).parsed.collect())


def test_receive_files_deduplicates_files_and_splits_them_into_lines(
    spark, database, out
):
    bom = "\N{BYTE ORDER MARK}".encode()
    delivered_files = [
        (1, 2, "guests", "a.csv", b"sent again"),
        (2, 1, "guests", "a.csv", bom),
        (3, 1, "guests", "a.csv", bom + b'h\r\n"x\n\n\xff\n' + bom + b"a\rb"),
        (4, 1, "guests", "a.csv", b"second of its name"),
        (5, 1, "guests", "_ö +%41:*/[x].gz", b"\n"),
        (6, 1, "legacy_guests", ".b", None),
        (7, 2, "legacy_guests", ".b", b"plain\n"),
        (8, 3, "staff", "", b""),
    ]
    expected = [
        (1, "_ö +%41:*/[x].gz", "guests", 1, "", None),
        (2, "a.csv", "guests", 1, "h\r", None),
        (3, "a.csv", "guests", 2, '"x', None),
        (4, "a.csv", "guests", 3, "", None),
        (5, "a.csv", "guests", 4, None, b"\xff"),
        (6, "a.csv", "guests", 5, "\N{BYTE ORDER MARK}a\rb", None),
        (7, ".b", "legacy_guests", 1, None, b"plain"),
    ]
    data_dir = database(delivered_files=delivered_files)
    for _ in range(2):
        assert_rows_equal(
            receiving.receive_files(spark, data_dir, out.root.path), expected
        )
    assert (
        Path(out.locate("inbox").path, "1", "guests", "a.csv").read_bytes()
        == delivered_files[2][-1]
    )
    assert receiving.receive_files(spark, database()).isEmpty()


def test_deliveries_append_after_a_crash_and_load_keeps_first_row_per_key(
    spark, database, tmp_path
):
    def ingest_delivery(name, text):
        (tmp_path / name / "bookings").mkdir(parents=True, exist_ok=True)
        (tmp_path / name / "bookings" / f"{name} 100%.csv").write_text(text)
        return receiving.receive_delivery(spark, str(tmp_path / name), data_dir)

    def append_partially_then_crash(store, name, df):
        original_append(store, name, df.where("line_no = 1"))
        raise InterruptedError

    data_dir = database()
    original_append = TableStore.append
    ingest_delivery("may", "head\n1;;;;\n2;;;;\n")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "append", append_partially_then_crash)
        ingest_delivery("june", "head\n2;;;;\n3;;;;\n")
    lines_df = ingest_delivery("june", "head\n2;;;;\n3;;;;\n")

    line_locations = [
        (f"{name} 100%.csv", line_no)
        for name in ("may", "june")
        for line_no in (1, 2, 3)
    ]
    expected = [
        (raw_id, *location) for raw_id, location in enumerate(line_locations, start=1)
    ]
    assert_rows_equal(lines_df.select("raw_id", "file_name", "line_no"), expected)
    loaded_df = stream_booking_files_load(spark, data_dir).select(
        "booking_id", "raw_id"
    )
    assert_rows_equal(loaded_df, [(1, 2), (2, 3), (3, 6)])
