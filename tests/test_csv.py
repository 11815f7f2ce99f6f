"""Tests for CSV ingestion and export using files on disk. All patient data is synthetic."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from steadydose.plans import loading
from steadydose.schemas import EVENTS, MATRIX, PATIENTS
from steadydose.session import session_settings
from steadydose.sources.csv_export import (
    get_latest_export_path,
    export_csv,
    read_exported_records,
)
from steadydose.sources.csv_files import read_lines
from steadydose.sources.warehouse import Warehouse
from tests.support import SimulatedStop, assert_same_rows, records, run_sql, stopping_at


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        b'\xef\xbb\xbfid,name,age\r\n1,"Ek, ""Bo""",30.0\r\n\r\n2\r\n'
    )
    (input_dir / "b.csv").write_text("zip_code,site,id\n00501,x,3\n1,2,3,4\n")

    patients_df = loading.ingest_patients(
        spark, str(tmp_path), str(tmp_path / "out"), "in/*.csv"
    )
    assert sorted(
        map(tuple, patients_df.select("id", "name", "age", "zip_code").collect())
    ) == [
        (1, 'Ek, "Bo"', 30, None),
        (2, None, None, None),
        (3, None, None, "00501"),
    ]
    (rejected,) = records(
        Warehouse(spark, str(tmp_path / "out")).read(f"{PATIENTS}_quarantine")
    )
    assert rejected["file_name"].endswith("b.csv")
    assert (rejected["line_no"], rejected["line_text"]) == (3, "1,2,3,4")


@pytest.mark.parametrize("files", ["empty", "*.csv"])
def test_ingest_raises_on_missing_input_files(spark, tmp_path, files):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        loading.ingest_patients(spark, str(tmp_path), files=files)


def scan_csv_contents(spark, data_dir: Path, *contents: str):
    for index, content in enumerate(contents):
        (data_dir / f"{index}.csv").write_text(content)
    df = loading.csv_scan(spark, str(data_dir), "*.csv")
    return df.orderBy("_file_name", "_line_no").drop("_file_name", "_line_no")


def test_scan_infers_lossless_schema(spark, tmp_path):
    first = "n,dose,zip,ok,note,blank\n1,2,00501,True,3,\n"
    second = "dose,n,note,zip,\n"
    df = scan_csv_contents(spark, tmp_path, first, second + "2.5,,true,90210,x\n").drop(
        "_corrupt_record"
    )
    assert df.schema.simpleString() == (
        "struct<n:bigint,dose:double,zip:string,ok:boolean,note:string,blank:string,_c4:string>"
    )
    assert df.collect() == [
        (1, 2.0, "00501", True, "3", None, None),
        (None, 2.5, "90210", None, "true", None, "x"),
    ]


def test_scan_preserves_numeric_precision(spark, tmp_path):
    large_int = 10**22
    precise_decimal = Decimal("0.12345678901234567")
    overflow_int = 10**40
    lines = [
        "id,long,zip,fine,endless,flag",
        f"90071992547409931,{large_int + 1},00501.0,{precise_decimal},{overflow_int},TRUE",
        f"90071992547409933,{large_int + 2},-7,1,1,0",
        "30.0,+30,,,,",
    ]
    assert scan_csv_contents(spark, tmp_path, "\n".join(lines)).drop(
        "_corrupt_record"
    ).collect() == [
        (
            90071992547409931,
            large_int + 1,
            "00501.0",
            precise_decimal,
            f"{overflow_int}",
            True,
        ),
        (90071992547409933, large_int + 2, "-7", 1, "1", False),
        (30, 30, None, None, None, None),
    ]


def test_scan_renames_duplicate_columns_and_flags_extra_fields(spark, tmp_path):
    df = scan_csv_contents(
        spark, tmp_path, "Name,a.b (`x`)\nA,1\n1,2,3\n", "name,name\nB,C\n"
    )
    assert df.columns == ["Name", "a.b (`x`)", "name_2", "name_c1", "_corrupt_record"]
    assert df.collect() == [
        ("A", 1, None, None, None),
        (None, None, None, None, "1,2,3"),
        (None, None, "B", "C", None),
    ]


def test_scan_handles_multiline_fields_and_unbalanced_quotes(spark, tmp_path):
    content = 'id,a,b\n1,5\'11" tall,x\n2,"one\n\nid,a,b\n""two""","\n"\n'
    content += '3,"a,\n",y\n4,"open\n5,z,z\n'
    assert scan_csv_contents(spark, tmp_path, content).select(
        "id", "a", "b"
    ).collect() == [
        (1, "5'11\" tall", "x"),
        (2, 'one\n\nid,a,b\n"two"', "\n"),
        (3, "a,\n", "y"),
        (4, '"open', None),
        (5, "z", "z"),
    ]


def test_scan_of_pharmacy_files_matches_stdlib_csv_reader(spark, sample_dir):
    rows = records(loading.csv_scan(spark, sample_dir))
    rows_by_location = {(row["_file_name"], row["_line_no"]): row for row in rows}
    lines = "list(line_text || chr(10) ORDER BY line_no) AS lines"
    files = run_sql(
        sample_dir, f"SELECT file_name, {lines} FROM pharmacy_csv GROUP BY ALL"
    )
    for name, lines in (file.values() for file in files.to_pylist()):
        reader = csv.reader([lines[0].lstrip("\ufeff"), *lines[1:]])
        header, line_no = next(reader), 2
        for fields in reader:
            row = rows_by_location.pop((name, line_no)) if fields else {}
            if len(fields) > len(header):
                raw_record = "".join(lines[line_no - 1 : reader.line_num])
                assert row["_corrupt_record"] + "\n" == raw_record
            else:
                for column, text in zip(header, fields):
                    candidates = map(
                        row.get, row.keys() & {column, f"{column}_2", f"{column}_3"}
                    )
                    assert any(
                        matches_source_text(value, text) for value in candidates
                    ), (name, column, text)
            line_no = reader.line_num + 1
    assert not rows_by_location


def matches_source_text(value, text: str) -> bool:
    if value is None or isinstance(value, str):
        return (value or "") == text
    if isinstance(value, bool):
        return text.strip().lower() in (("true", "1") if value else ("false", "0"))
    return Decimal(str(value)) == Decimal(text)


def test_scan_matches_ingest_for_string_columns(spark, sample_dir):
    string_cols = ["name", "address_line2", "county", "zip_code", "phone"]
    scanned_df = loading.csv_scan(spark, sample_dir, loading.PATIENT_FILES)
    assert_same_rows(
        scanned_df.filter("_corrupt_record IS NULL").select(*string_cols),
        loading.ingest_patients(spark, sample_dir).select(*string_cols),
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 2001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = records(read_lines(spark, str(tmp_path)))
    assert len(lines) == 4000
    assert all(line["line_no"] == int(line["line_text"]) for line in lines)


def test_csv_files_and_line_tables_produce_same_result(spark, small_dir, tmp_path):
    sources = ["patient_csv", "activity_csv", "income_csv"]
    for source in sources:
        (tmp_path / source).mkdir()
        text_expr = "string_agg(line_text, chr(10) ORDER BY line_no) AS text"
        files = run_sql(
            small_dir, f"SELECT file_name, {text_expr} FROM {source} GROUP BY ALL"
        )
        for file in files.to_pylist():
            (tmp_path / source / file["file_name"]).write_text(
                file["text"], encoding="utf-8"
            )
    assert_same_rows(
        loading.csv_to_patient_matrix(
            spark, str(tmp_path), None, "2025-06-01", *sources
        ),
        loading.csv_to_patient_matrix(spark, small_dir),
    )


@pytest.mark.parametrize("table", [EVENTS, MATRIX])
def test_interrupted_batch_run_can_be_restarted(
    spark, small_dir, tmp_path, monkeypatch, table
):
    interrupted, baseline = (
        Warehouse(spark, str(tmp_path / name)) for name in ("stopped", "clean")
    )
    with stopping_at(monkeypatch, f"/{table}/"), pytest.raises(SimulatedStop):
        loading.csv_to_patient_matrix(spark, small_dir, interrupted.folder.path)
    assert not interrupted.exists(table)

    for warehouse in (interrupted, baseline):
        loading.csv_to_patient_matrix(spark, small_dir, warehouse.folder.path)
    assert interrupted.tables() == baseline.tables()
    for name in baseline.tables():
        assert_same_rows(interrupted.read(name), baseline.read(name))


def test_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    texts = [" a ", "b,c", 'd"e', "f\ng", "h\r\ni", "j\\", "#k", "ü", ""]
    source_df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    export_csv(spark.range(100), str(tmp_path))
    export_csv(source_df.coalesce(1), str(tmp_path), records_per_file=4)

    files = sorted(Path(get_latest_export_path(spark, str(tmp_path))).glob("*.csv"))
    exported_texts = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as file:
            exported_texts += [row["text"] for row in csv.DictReader(file)]
    assert len(files) == 3
    assert exported_texts == texts
    assert read_exported_records(spark, str(tmp_path)).count() == len(texts)
    scanned_df = loading.csv_scan(
        spark, get_latest_export_path(spark, str(tmp_path)), "*.csv"
    ).orderBy("n")
    assert [row.text or "" for row in scanned_df.collect()] == [
        t.replace("\r", "") for t in texts
    ]
