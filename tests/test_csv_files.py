"""Test parsing of delivered CSV files. The malformed files and lines here are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.runtime.session import session_settings
from storelens.sources.csv_files import (
    MISSING_VALUES,
    SALES_FIELDS,
    STORE_FIELDS,
    read_deliveries,
    read_folder,
)
from tests.builders import SALES_HEADER, make_delivered_files, make_dataframe, values
from tests.comparison import assert_same_rows
from tests.messy_chain import generate_dirty_tables


def read(spark, *contents, fields=SALES_FIELDS):
    return read_deliveries(
        make_dataframe(spark, make_delivered_files(*contents), "sales_files"), fields
    )


def test_maps_columns_using_each_files_header(spark):
    df = read(
        spark,
        "Store,Sales\n1,10",
        '\N{BYTE ORDER MARK}"Sales",Extra,Store\r\n20,x,2\r\n',
        "store,Sales\n3,30",
    )
    assert values(df, "file_id", "store", "sales_amount") == [
        (1, 1, 10),
        (2, 2, 20),
        (3, None, 30),
    ]


def test_counts_blank_lines_and_flags_malformed_lines(spark):
    df = read(
        spark, "Store,Sales\n\n1\n1,2,3\n \nStore,Sales\n4,", None, "", SALES_HEADER
    )
    assert values(df, "line_no", "is_malformed", "store") == [
        (3, True, None),
        (4, True, None),
        (5, True, None),
        (6, False, None),
        (7, False, 4),
    ]


@pytest.mark.parametrize(
    ("header", "column", "accepted", "refused"),
    [
        (
            "Open",
            "is_open",
            {"007": 7, "7.0": 7, " -1 ": -1},
            ["7.5", "7.", "+7", "3000000000", "\t7", "٧"],
        ),
        ("Store", "store", {"9007199254740993": 2**53 + 1}, ["9" * 20, "NA"]),
        (
            "Sales",
            "sales_amount",
            {"12.5": 12.5, '" -3"': -3},
            ['"1,234"', "1e3", "NaN", "inf", ".5", "9" * 400],
        ),
        (
            "Date",
            "sales_date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2015-1-2", "2015-01-02 03:00"],
        ),
        (
            "StateHoliday",
            "state_holiday",
            {" na ": "na", '"a ""b"", c"': 'a "b", c'},
            ['""', "n/a", '"null"'],
        ),
    ],
)
def test_unparseable_values_become_null(spark, header, column, accepted, refused):
    df = read(spark, "\n".join([header, *accepted, *refused]))
    assert [value for _, value in values(df, "line_no", column)] == [
        *accepted.values(),
        *[None] * len(refused),
    ]


def test_ignores_null_file_content_with_ansi_mode_disabled(spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert values(read(spark, None, "Store\n1"), "store") == [1]


def test_unclosed_quote_affects_only_its_own_line(spark):
    df = read(spark, 'Store,Sales\n"1,5,6\n2,7')
    assert values(df, "line_no", "is_malformed", "store") == [
        (2, True, None),
        (3, False, 2),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    df = read(
        spark, 'SiteNotes,Store\n"' + '店,""' * 50_000 + '",1', fields=STORE_FIELDS
    )
    assert values(df, "store", "site_notes") == [(1, '店,"' * 50_000)]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(alphabet='ab,"\\; 店\t', max_size=8), min_size=30, max_size=60))
def test_free_text_round_trips_through_standard_csv_writer(spark, notes):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("SiteNotes", "Store"), *zip(notes, range(len(notes)))]
    )
    trimmed = [
        None if note.strip(" ") in MISSING_VALUES else note.strip(" ") for note in notes
    ]
    assert values(
        read(spark, buffer.getvalue(), fields=STORE_FIELDS), "store", "site_notes"
    ) == list(enumerate(trimmed))


def test_read_folder_with_file_splits_matches_read_deliveries(spark, tmp_path):
    contents = [
        file["content"]
        for file in generate_dirty_tables()["sales_files"]
        if file["content"] is not None
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"district {index}").mkdir()
        (tmp_path / f"district {index}" / "trade.csv").write_bytes(content.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        from_files = (
            read_folder(spark, str(tmp_path), SALES_FIELDS)
            .drop("file_id", "loaded_at")
            .toArrow()
        )
    assert_same_rows(from_files, read(spark, *contents).drop("file_id", "loaded_at"))
