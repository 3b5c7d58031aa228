"""Compare column expressions with plain Python equivalents on hand-picked and generated values."""

import csv
import io
from datetime import date, datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from latebird.functions.cells import (
    missing_as_null,
    parse_integer,
    is_malformed_integer,
    record_key,
    row_hash,
    sql_text,
)
from latebird.functions.clock import (
    make_calendar_date,
    hhmm_to_hour,
    hhmm_to_timestamp,
    next_date,
)
from latebird.functions.csv_text import parse_csv_line
from latebird.sources.tables import create_small_dataframe
from tests.samples import EDGE_CASE_CODES, EDGE_CASE_NUMBERS
from tests.support import integer, known


def test_integer_and_missing_value_parsing_matches_python_reference(spark):
    short_strings = (
        "".join(chars) for n in range(5) for chars in product("07+- \v.\x00e", repeat=n)
    )
    limits = [
        str(number) for number in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1)
    ] + ["0" * 40 + "5"]
    df = create_small_dataframe(
        spark,
        [(text,) for text in (*EDGE_CASE_NUMBERS, *limits, *short_strings)],
        "`a ``b` string",
    )
    parsed_df = df.select(
        "*",
        parse_integer("a `b"),
        missing_as_null("a `b"),
        is_malformed_integer("a `b"),
    )
    for text, number, code, is_malformed in parsed_df.repartition(2).collect():
        assert (number, code) == (integer(text), known(text))
        assert is_malformed == (known(text) is not None and integer(text) is None)


def test_record_keys_differ_exactly_when_values_differ(spark):
    pairs = list(product([*EDGE_CASE_CODES, "a", "ab", "b", "\xff", "\x00"], repeat=2))
    keys_df = (
        create_small_dataframe(spark, pairs, "a string, b string")
        .select(record_key(["a", "b"]))
        .distinct()
    )
    assert keys_df.count() == len({(a or "", b or "") for a, b in pairs})


def test_string_literals_round_trip_through_sql_transformer(spark):
    values = [
        *EDGE_CASE_CODES[1:],
        "__THIS__",
        "___THIS___",
        "\\u0041",
        "${env:HOME}",
        "a\nb",
        "\x00",
        "%\\_",
    ]
    statement = f"SELECT array({', '.join(map(sql_text, values))}) FROM __THIS__"
    assert (
        SQLTransformer(statement=statement).transform(spark.range(1)).first()[0]
        == values
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_small_dataframe(
        spark, [(None, 5), (5, None), (None, None), (0, 0)], "a int, b int"
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4


def test_invalid_dates_and_times_return_null(spark):
    def to_datetime(year, month, day, hhmm):
        try:
            return datetime(year, month, day, *divmod(hhmm, 100))
        except (TypeError, ValueError):
            return None

    years = [None, 0, 1, 1900, 2008, 9999, 10000, 2**31 - 1]
    times = [None, -100, -5, 0, 230, 575, 2359, 2400]
    rows = product(years, [0, 2, 3, 13], [0, 9, 29, 30], times)
    df = create_small_dataframe(
        spark, rows, "year int, month int, dayofmonth int, clock int"
    )
    for *parts, timestamp, hour in df.select(
        "*", hhmm_to_timestamp("clock"), hhmm_to_hour("clock")
    ).collect():
        assert timestamp == to_datetime(*parts)
        assert hour == (None if parts[3] is None else parts[3] // 100)


def test_next_date_handles_month_and_year_boundaries(spark):
    df = create_small_dataframe(
        spark,
        [(2008, 2, 28), (2008, 12, 31), (9999, 12, 31)],
        "year int, month int, dayofmonth int",
    )
    next_dates = [
        day for (day,) in df.select(next_date(make_calendar_date())).collect()
    ]
    assert next_dates == [date(2008, 2, 29), date(2009, 1, 1), None]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_parse_csv_line_round_trips_csv_writer_output(spark, records):
    records = [*records, ['x,"' * 50_000, "end"]]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_small_dataframe(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        fields for (fields,) in lines_df.select(parse_csv_line(F.col("line"))).collect()
    ] == records * 2
