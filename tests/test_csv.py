"""Tests for CSV exports and validated imports. The malformed files are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.plans.csv_exchange import HeaderMismatch, import_csv
from tallyhouse.sources.csv_files import CsvExport, IncompleteExportError
from tallyhouse.sources.scratch import new_scratch_location
from tests.support import assert_rows, list_data_files

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "N/A",
    "\\N",
    "007",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#",
    "\t",
]
EDGE_CASE_STRINGS += [
    "\r",
    "\n",
    "\r\n",
    " a\r\nb ",
    "\0",
    "\ufeffx",
    "外🙂",
    "x" * 200_000,
]


@pytest.mark.parametrize("width", [1, 3])
def test_edge_case_strings_round_trip_in_every_column(spark, folder, width):
    rows = [(text,) * width for text in EDGE_CASE_STRINGS]
    export = CsvExport(folder)
    export.write(
        spark.createDataFrame(rows, ", ".join(f"c{n} string" for n in range(width)))
    )
    assert_rows(export.read(), rows)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('",\\\r\n \t#a外')] * 2),
        min_size=60,
        max_size=90,
    )
)
def test_special_character_combinations_round_trip(spark, rows):
    export = CsvExport(new_scratch_location(spark, "export"))
    export.write(spark.createDataFrame(rows, "a string, b string"))
    assert_rows(export.read(), rows)


def test_typed_values_round_trip(spark, folder):
    schema = "a bigint, b decimal(28,2), c double, d date, e timestamp_ntz, f timestamp, g boolean"
    timestamp = datetime(2020, 10, 4, 2, 30, 0, 1)
    rows = [
        (
            -(2**63),
            Decimal("9" * 26 + ".99"),
            1 / 3,
            date(2020, 2, 29),
            timestamp,
            timestamp,
            True,
        ),
        (
            0,
            Decimal(0),
            float("nan"),
            date(1970, 1, 1),
            datetime(1970, 1, 1),
            None,
            False,
        ),
        (None, None, float("-inf"), None, None, None, None),
        (None,) * 7,
    ]
    export = CsvExport(folder)
    export.write(spark.createDataFrame(rows, schema))
    assert_rows(export.read(), rows)


def test_reexporting_a_day_overwrites_only_that_partition(spark, folder):
    export = CsvExport(folder)
    schema = "dt string, text string"
    export.write_days(
        spark.createDataFrame([("2021-04-13", "a"), ("2021-04-14", "b")], schema)
    )
    export.write_days(spark.createDataFrame([("2021-04-14", "c")], schema))
    assert_rows(export.read(), [("2021-04-13", "a"), ("2021-04-14", "c")])


def test_read_raises_after_failed_write(spark, folder):
    export = CsvExport(folder)
    export.write(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        export.write(
            spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS id")
        )
    assert not export.is_finished()
    with pytest.raises(IncompleteExportError):
        export.read()


@pytest.fixture
def imported(run, tmp_path):
    """Provide a helper that imports CSV contents and returns target and quarantine DataFrames."""

    def load(
        *contents: str, schema="code string, units int, price decimal(5,2)", **options
    ):
        input_dir = tmp_path / "incoming"
        input_dir.mkdir(exist_ok=True)
        for index, text in enumerate(contents):
            (input_dir / f"{index}.csv").write_bytes(text.encode())
        tables = run.target("rows"), run.target("rejects")
        import_csv(run.spark, str(input_dir), schema, *tables, **options)
        return [table.read() for table in tables]

    return load


def test_invalid_rows_are_quarantined_with_raw_values_and_reason(imported):
    target_df, quarantine_df = imported(
        "\ufeffcode,units,price\n007, +04 ,1.500\n,,\n" + '"","",""\n',
        "code,units,price\na,4.5,1\nb,3000000000,1000\nc,1,1.005\nd,1\ne,1,1,1\n",
    )
    assert_rows(
        target_df, [("007", 4, Decimal("1.5")), (None, None, None), ("", None, None)]
    )
    assert_rows(
        quarantine_df,
        [
            ("a", "4.5", "1", None, "units is not int"),
            (
                "b",
                "3000000000",
                "1000",
                None,
                "units is not int; price is not decimal(5,2)",
            ),
            ("c", "1", "1.005", None, "price is not decimal(5,2)"),
            ("d", "1", None, "d,1", "wrong number of fields"),
            ("e", "1", "1", "e,1,1,1", "wrong number of fields"),
        ],
    )


def test_dates_and_timestamps_are_not_silently_truncated_or_padded(imported):
    lines = [
        "day,time,reason",
        "2020-02-29,2020-02-29T10:00:00.5,fits",
        "2021-02-29,,no such day",
        "2021,,only a year",
        "2021-01-01 10:00,,more than a day",
        ",2021-01-01 10:00:00+08:00,a zone",
        ",2021-01-01 10:00:00.1234567,too fine",
    ]
    schema = "day date, time timestamp_ntz, reason string"
    target_df, quarantine_df = imported("\n".join(lines), schema=schema)
    assert_rows(
        target_df,
        [(date(2020, 2, 29), datetime(2020, 2, 29, 10, 0, 0, 500_000), "fits")],
    )
    assert_rows(
        quarantine_df.select("reason"), [(line.split(",")[2],) for line in lines[2:]]
    )


def test_supports_configured_crlf_line_endings(imported):
    target_df, _ = imported('code,units,price\r\n"a\nb",1,2\r\n', line_end="\r\n")
    assert_rows(target_df, [("a\nb", 1, Decimal(2))])


@pytest.mark.parametrize("header", ["code,price,units", "code,units", "a,1,2"])
def test_header_mismatch_aborts_import_and_preserves_output(run, imported, header):
    valid_csv = "code,units,price\na,1,2\n"
    imported(valid_csv)
    files_before = list_data_files(run.output)
    with pytest.raises(HeaderMismatch):
        imported(valid_csv, f"{header}\nb,1,2\n")
    assert list_data_files(run.output) == files_before
