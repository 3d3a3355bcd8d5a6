import math
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyframe.jobs.support import ticket_export_ingest
from tallyframe.sources.csv_exports import ExportError, read_export, write_export
from tests.helpers import assert_same_rows, make_df, values
from tests.rows import ticket

TEXTS = (
    st.none() | st.text('a ,"\\\n\r\t#é😀\x00\ufeff', max_size=6) | st.text(max_size=10)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=60, max_size=200))
@example([(None, None), ("", ""), ('""', '"'), ("\r\n", "\r"), ("x" * 100_000, "\\")])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, records):
    path = str(tmp_path_factory.mktemp("csv") / "export")
    schema = "a STRING, b STRING"
    write_export(make_df(spark, schema, records), path)
    assert_same_rows(read_export(spark, path, schema).collect(), records)


def test_round_trip_preserves_typed_values(spark, tmp_path):
    schema = "x DOUBLE, n BIGINT, price DECIMAL(10,2), day DATE, at TIMESTAMP_NTZ, ok BOOLEAN"
    fixed_values = -(2**63), "0.10", "1899-12-31", "2024-03-31 02:30:00.000001", True
    doubles = [0.1 + 0.2, 5e-324, -0.0, math.nan, math.inf, -math.inf]
    source_df = make_df(
        spark, schema, [(None,) * 6, *[(x, *fixed_values) for x in doubles]]
    )
    write_export(source_df, f"{tmp_path}/export")
    result_df = read_export(spark, f"{tmp_path}/export", schema)
    assert result_df.dtypes == source_df.dtypes
    assert sorted(map(repr, result_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_spreadsheet_export_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffday,extra,id\r\n2024-01-05,x,1\r\n,y,2\r\n".encode()
    )
    df = read_export(spark, str(tmp_path), "id INT, day DATE")
    assert values(df) == [(1, date(2024, 1, 5)), (2, None)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    with pytest.raises(ExportError, match="lacks the column.* day"):
        read_export(spark, str(tmp_path), "id INT, day DATE")


@pytest.mark.parametrize("day", ["2024-02-30", "05/01/2024", "2024", "2024-01-05 soon"])
def test_invalid_date_error_includes_value_and_file(spark, tmp_path, day):
    (tmp_path / "a.csv").write_text(f"id,day\n1,{day}\n")
    with pytest.raises(
        Exception, match=f"unreadable date '{day}' in column day of .*a.csv"
    ):
        read_export(spark, str(tmp_path), "id INT, day DATE").collect()


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("low,high\n1,2\n")
    (tmp_path / "b.csv").write_text("high,low\n4,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path), "low INT, high INT").collect()


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_ingest_preserves_embedded_line_breaks(spark, tmp_path, end):
    texts = ["a\r\nb", "a\nb", "a\rb", "\r\n", "\n\r", "\r"]
    tickets = [ticket(issue_type=f'"{text}"') for text in texts]
    records = [tickets[0].keys(), *(map(str, row.values()) for row in tickets)]
    (tmp_path / "a.csv").write_bytes(
        "".join(",".join(fields) + end for fields in records).encode()
    )
    ingested_df = ticket_export_ingest(spark, str(tmp_path))
    assert values(ingested_df.orderBy("row_id"), "issue_type") == texts


@pytest.mark.parametrize("larger", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_files_with_mismatched_line_endings_are_rejected(spark, tmp_path, larger):
    for name, line_ending in {"a": "\n", "b": "\r\n"}.items():
        records = ["id,note", *["1,x"] * (9 if line_ending == larger else 1), ""]
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(records).encode())
    with pytest.raises(Exception, match="header does not conform|lacks the column"):
        read_export(spark, str(tmp_path), "id INT, note STRING").collect()
