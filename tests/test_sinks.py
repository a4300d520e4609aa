"""CSV export round trips: values, NULLs, empty strings and white space survive."""

from __future__ import annotations

import datetime as dt

from shopmart.plans import sinks
from tests.oracle import assert_same


def test_sink_csv_matches_the_source(spark, odd_dir):
    assert_same(sinks.sink_csv(spark, odd_dir), odd_dir, sinks.SINK_CSV_SQL)


def test_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up rows exercising quoting, padding, NULL against empty, and Unicode.
    rows = [
        (1, "", None, " lead", "trail\t", 'say "hi", then go', "two\nlines", "Ünïcødé €",
         dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, None, "", "\t", "  ", "120.500", "NA", "null", dt.datetime(2024, 1, 2, 3, 4, 5)),
        (3, None, None, None, None, None, None, None, None),
    ]
    schema = (
        "id bigint, a string, b string, c string, d string, e string, f string, g string, "
        "ts timestamp_ntz"
    )
    df = spark.createDataFrame(rows, schema)
    back = sinks.csv_round_trip(df, f"{scratch_dir}/out")
    assert back.schema == df.schema
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_second_write_does_not_touch_the_first(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x")], "id bigint, v string")
    first = sinks.csv_round_trip(df, f"{scratch_dir}/out")
    second = sinks.csv_round_trip(df, f"{scratch_dir}/out")
    assert first.collect() == second.collect() == df.collect()
