"""Test the splittable CSV reader against Python's csv module on synthetic edge-case files."""

import csv
import gzip
import io
import random

import pytest

from forecourt.sources import csv_records
from forecourt.sources.csv_records import read_records
from tests.support.tables import session_settings

EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    '","',
    "\n",
    "\r\n",
    "\n\n",
    "\r",
    "\\",
    " ",
    "\0",
    "￿",
    "æ😀",
    "word",
]


def make_edge_case_rows(num_rows, num_columns):
    rng = random.Random(num_rows)
    return [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 5)))
            for _ in range(num_columns)
        ]
        for _ in range(num_rows)
    ]


def to_csv_text(rows, line_end="\r\n"):
    quoting = csv.QUOTE_MINIMAL if line_end == "\r\n" else csv.QUOTE_ALL
    csv.writer(
        buffer := io.StringIO(), lineterminator=line_end, quoting=quoting
    ).writerows(rows)
    return buffer.getvalue()


def read(spark, path, *columns):
    records_df = read_records(spark, str(path)).orderBy("source_row")
    return [list(row) for row in records_df.select(*columns).collect()]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_single_file_is_split_across_tasks(spark, tmp_path, monkeypatch, line_end):
    rows = make_edge_case_rows(300, 3)
    # A multiline value that spans entire splits and whose lines look like CSV records.
    rows[100][1] = "1,2,3\n" * 700
    (tmp_path / "one.csv").write_bytes(
        to_csv_text([["a", "b", "c"], *rows], line_end).encode()
    )
    original_scan = csv_records._scan
    scan_results = []
    monkeypatch.setattr(
        csv_records,
        "_scan",
        lambda *args: scan_results.append(original_scan(*args)) or scan_results[0],
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with session_settings(spark, small_split_conf):
        actual = read(spark, tmp_path, "record_no", "a", "b", "c")
    assert actual == [
        [n, *(value or None for value in row)] for n, row in enumerate(rows, start=1)
    ]
    entries = scan_results[0][1].values()
    assert len(entries) >= 8 and {entry.in_quotes for entry in entries} == {False, True}


def test_headers_line_endings_and_malformed_records_are_handled_per_file(
    spark, tmp_path
):
    files = {
        "1.csv": b'\xef\xbb\xbfa,b.c\r\n\r\n17" alloy,"x\r\ny"\r\nshort\r\n"half" quoted,2,surplus',
        "2 empty.csv": b"",
        "3 header only.csv": b"a,unused\n",
        "4.csv.gz": gzip.compress(b'B.C,,A\n"",_,last\n\n"never\nclosed\n'),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert read(
        spark, tmp_path, "source_row", "record_no", "a", "`b.c`", "unused", "_c1"
    ) == [
        [1, 1, '17" alloy', "x\r\ny", None, None],
        [2, 2, "short", None, None, None],
        [3, 3, '"half" quoted', "2", None, None],
        [4, 1, "last", None, None, "_"],
        [5, 2, None, '"never\nclosed', None, None],
    ]


def test_empty_directory_returns_no_records_and_missing_directory_raises(
    spark, tmp_path
):
    assert read(spark, tmp_path, "*") == []
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "absent"))


def test_reads_with_session_reused_with_startup_config(spark, tmp_path):
    reused_session = spark.builder.config("spark.task.maxFailures", "1").getOrCreate()
    (tmp_path / "cars.csv").write_text("brand\nFiat\n")
    assert [
        row.brand for row in read_records(reused_session, str(tmp_path)).collect()
    ] == ["Fiat"]
