"""Byte-level tests for CSV import and export. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import product
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import assert_same, make_source_dfs, rows_of
from weighbridge import Store
from weighbridge.functions.csv_cells import decode_line
from weighbridge.jobs.exchange import export_ledger_csv, import_ledger_csv
from weighbridge.sources.ledger_csv import parse_lines, read_lines
from weighbridge.sources.schemas import LEDGER_COLUMNS

HEADER = b"Type,Date,SeriesID,Account,Group,Series,Value"


def parse_csv_rows(spark, lines, *columns):
    numbered_lines = [
        (1, line_no, line) for line_no, line in enumerate([HEADER, *lines], start=1)
    ]
    parsed_df = parse_lines(
        make_source_dfs(spark, ledger_lines=numbered_lines)["ledger_lines"]
    )
    return [row[1:] for row in rows_of(parsed_df, "line_no", *columns)]


def fields_by_hand(line: str) -> list[str | None]:
    """Split a CSV line with a character-level state machine, used as the reference parser."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "after quote"
        elif state in ("start", "plain"):
            fields[-1], state = fields[-1] + char, "plain"
        elif state == "quoted" or (state == "after quote" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        else:
            state = "closed"
    return [field or None for field in fields]


def test_decodes_all_bytes_as_cp1252(spark):
    expected = "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(256)
    )
    decoded = [
        decode_line(F.lit(raw)) for raw in (bytes(range(256)), "é".encode(), b"\x80")
    ]
    assert tuple(spark.range(1).select(*decoded).first()) == (expected, "Ã©", "€")


def test_parses_dates_and_numbers(spark):
    july = date(2015, 7, 1)
    cases = {
        (b"7/1/2015", b'"1,234.5"'): (july, 1234.5),
        (b" 2015-07-01 ", b" -1.25E+03 "): (july, -1250),
        (b"2015-07-01 00:00:00.000", b".5"): (july, 0.5),
        (b"2/30/2015", b"NaN"): (None, None),
        (b"20150701", b"1e999"): (None, None),
        (b"2015-07-01 25:00:00", b"12.5 t"): (None, None),
    }
    lines = [b"AC,%s,,,,,%s" % pair for pair in cases]
    assert parse_csv_rows(spark, lines, "entry_date", "amount") == list(cases.values())


def test_unquotes_fields_and_pads_or_truncates_rows(spark):
    lines = [
        b'"a, ""b""",,"open, to the end',
        b'in"side,, spaced ,,,,,extra',
        b"",
        b" ",
    ]
    assert parse_csv_rows(spark, lines, "scenario", "series_id", "field_count") == [
        ('a, "b"', "open, to the end", 3),
        ('in"side', " spaced ", 8),
        (" ", None, 1),
    ]


def test_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('",a ', repeat=length)
    ]
    expected = [
        (len(fields), fields[0], [*fields, None, None][2])
        for fields in map(fields_by_hand, lines)
    ]
    assert (
        parse_csv_rows(
            spark, map(str.encode, lines), "field_count", "scenario", "series_id"
        )
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert parse_csv_rows(
        spark, [b'"' + b'x,""' * 200_000 + b'",,id'], "scenario", "series_id"
    ) == [('x,"' * 200_000, "id")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        b"%d \x80\xe9" % line_no if line_no % 7 else b"" for line_no in range(1, 3000)
    ]
    (tmp_path / "large.csv").write_bytes(b"\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    assert rows_of(read_lines(session, str(tmp_path)), "line_no", "raw_line") == list(
        enumerate(lines, start=1)
    )


def test_directory_import_skips_first_line_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        HEADER + b"\nAC,7/1/2015,A1a,W,Wet,\x80\x92\xe9,1\n\n" + HEADER
    )
    (tmp_path / "b.csv").write_bytes(b"another header\nFC")
    assert rows_of(
        import_ledger_csv(spark, {}, csv_folder=str(tmp_path)),
        "scenario",
        "series",
        "amount",
    ) == [
        ("AC", "€’é", 1),
        ("FC", None, None),
        ("Type", "Series", None),
    ]


def test_export_writes_expected_bytes_and_overwrites_previous_export(spark, tmp_path):
    row = (
        "AC",
        date(2021, 2, 3),
        "",
        ' a,"b" ',
        "€é\r\n",
        "東\N{PILE OF POO}\x80",
        0.1 + 0.2,
    )
    export_ledger_csv(
        spark, make_source_dfs(spark, ledger_entries=[row] * 9), str(tmp_path)
    )
    export_ledger_csv(
        spark, make_source_dfs(spark, ledger_entries=[row] * 2), str(tmp_path)
    )

    export_dir = Path(Store(spark, str(tmp_path)).folders("ledger_csv")[0])
    lines_per_file = [
        path.read_bytes().splitlines() for path in export_dir.glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {HEADER}
    expected = b'AC,2021-02-03,," a,""b"" ",\x80\xe9  ,???,0.30000000000000004'
    assert [line for lines in lines_per_file for line in lines[1:]] == [expected] * 2


def test_export_preserves_all_representable_values(spark):
    chars = [
        bytes([byte]).decode("cp1252", "ignore") or chr(byte)
        for byte in range(256)
        if byte not in b"\r\n"
    ]
    texts = [
        *chars,
        *map("".join, product('",\\ #\x00', repeat=3)),
        "ï»¿",
        "NULL",
        "Type",
    ]
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    amounts = [5e-324, 1e7, -1.7976931348623157e308, 2e23, None]
    sources = make_source_dfs(
        spark,
        ledger_entries=[
            (text, dates[n % 3], *[text] * 4, amounts[n % 5])
            for n, text in enumerate(texts)
        ],
    )
    assert rows_of(export_ledger_csv(spark, sources)) == rows_of(
        sources["ledger_entries"]
    )


def test_export_import_round_trip(spark, awkward, tmp_path):
    exported_df = export_ledger_csv(spark, awkward, str(tmp_path))
    imported_df = import_ledger_csv(
        spark, {}, csv_folder=Store(spark, str(tmp_path)).folders("ledger_csv")[0]
    )
    assert_same(imported_df.select(*LEDGER_COLUMNS), exported_df)
